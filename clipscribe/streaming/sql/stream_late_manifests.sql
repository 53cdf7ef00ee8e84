SELECT s.job_master_id, s.id AS job_sub_id, m.pre_job_id, r.job_sub_id AS pre_sub_id,
       CASE WHEN s.created_datetime >= r.updated_datetime THEN s.created_datetime
            WHEN s.created_datetime < r.updated_datetime THEN r.updated_datetime END AS ready_at,
       (epoch_us(ready_at) - epoch_us(s.created_datetime)) // 1000000 AS wait_seconds
FROM job_subs s
JOIN job_masters m ON m.id = s.job_master_id
JOIN job_sub_results r ON r.job_master_id = m.pre_job_id
WHERE s.process_code = 'STT' AND s.state IN ('WAIT', 'FAIL')
