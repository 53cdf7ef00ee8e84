-- uses: counted_jobs, master_inputs
WITH jobs AS (
    SELECT *, state = 'PROGRESS'
              AND coalesce(updated_datetime < TIMESTAMP '2029-12-31', true) AS stale
    FROM counted_jobs WHERE process_code = 'STT'
), queue AS (
    SELECT job_master_id, min(job_sub_id) AS first_sub_id
    FROM jobs JOIN master_inputs USING (job_master_id)
    WHERE (state IN ('WAIT', 'FAIL') OR (stale AND NOT id_taken))
      AND project_type_code = 'A' AND pre_sub_id IS NOT NULL
    GROUP BY ALL
)
SELECT job_master_id, job_sub_id, updated_datetime AS claimed_at,
       if(id_taken, NULL, history_cnt + 1) AS fail_id, if(id_taken, 'PROGRESS', 'FAIL') AS state,
       job_sub_id IS NOT DISTINCT FROM first_sub_id AS requeued
FROM jobs LEFT JOIN queue USING (job_master_id)
WHERE stale
