WITH numbered AS (
    SELECT job_master_id, job_sub_id, h.id AS old_id,
           row_number() OVER (PARTITION BY job_master_id, job_sub_id ORDER BY h.id) AS id,
           user_id, process_code, state, reject_state
    FROM job_sub_histories h
)
SELECT * FROM numbered
QUALIFY bool_or(id != old_id) OVER (PARTITION BY job_master_id, job_sub_id)
