-- uses: queue_candidates, master_outcomes
SELECT c.job_master_id, c.job_sub_id, o.state, o.value,
       c.history_cnt + if(h.id IS NULL, 2, 1) AS history_cnt, o.state AS master_state
FROM queue_candidates c
JOIN master_outcomes o ON o.job_master_id = c.job_master_id
LEFT JOIN job_sub_histories h
       ON h.job_master_id = c.job_master_id AND h.job_sub_id = c.job_sub_id
      AND h.id = c.history_cnt + 2
WHERE c.project_type_code = 'A' AND c.reject_reason IS NULL
