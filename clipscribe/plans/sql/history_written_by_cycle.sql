-- The claim row and the closing row of each job that a cycle runs.
-- uses: accepted_jobs, master_outcomes
SELECT job_master_id, job_sub_id, history_cnt + 1 AS id, 'PROGRESS' AS state, '0' AS reject_state
FROM accepted_jobs
UNION ALL
SELECT a.job_master_id, a.job_sub_id, a.history_cnt + 2, o.state,
       CASE WHEN h.id IS NOT NULL THEN h.reject_state
            WHEN o.state = 'FAIL' THEN '0'
            ELSE a.reject_state END
FROM accepted_jobs a
JOIN master_outcomes o ON o.job_master_id = a.job_master_id
LEFT JOIN job_sub_histories h
       ON h.job_master_id = a.job_master_id AND h.job_sub_id = a.job_sub_id
      AND h.id = a.history_cnt + 2
