-- uses: counted_jobs, accepted_jobs
SELECT s.job_master_id, s.job_sub_id,
       if(a.job_sub_id = s.job_sub_id, 'PROGRESS', s.state) AS state,
       if(a.job_sub_id = s.job_sub_id, TIMESTAMP '2030-01-01', s.updated_datetime)
           AS updated_datetime,
       if(a.job_sub_id IS NULL, m.current_state, 'PROGRESS') AS master_state,
       if(a.job_sub_id IS NULL, m.updated_datetime, TIMESTAMP '2030-01-01') AS master_updated,
       s.history_cnt + if(a.job_sub_id = s.job_sub_id, 1, 0) AS history_cnt,
       if(a.job_sub_id = s.job_sub_id, s.history_cnt + 1, NULL) AS claim_id
FROM counted_jobs s
LEFT JOIN job_masters m ON m.id = s.job_master_id
LEFT JOIN accepted_jobs a ON a.job_master_id = s.job_master_id
