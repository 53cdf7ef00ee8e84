-- uses: master_inputs, rejected_jobs
WITH waiting AS (
    SELECT job_master_id, id AS job_sub_id, state,
           min(id) OVER (PARTITION BY job_master_id) AS lowest_id
    FROM job_subs WHERE process_code = 'STT' AND state IN ('WAIT', 'FAIL')
)
SELECT w.job_master_id, w.job_sub_id, w.state,
       CASE WHEN i.job_master_id IS NULL THEN 'NO_MASTER'
            WHEN i.known_project_id IS NULL THEN 'NO_PROJECT'
            WHEN i.project_type_code IS DISTINCT FROM 'A' THEN 'OTHER_TYPE'
            WHEN i.pre_job_id IS NULL THEN 'NO_PREDECESSOR'
            WHEN i.pre_sub_id IS NULL THEN 'NO_MANIFEST'
            WHEN w.lowest_id < w.job_sub_id THEN 'SIBLING_FIRST'
            ELSE coalesce(r.reject_reason, 'READY') END AS reason,
       CASE WHEN reason = 'SIBLING_FIRST' THEN w.lowest_id END AS first_sub_id
FROM waiting w
LEFT JOIN master_inputs i ON i.job_master_id = w.job_master_id
LEFT JOIN rejected_jobs r ON r.job_master_id = w.job_master_id AND r.job_sub_id = w.job_sub_id
