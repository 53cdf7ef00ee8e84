-- uses: queue_candidates
SELECT c.history_cnt + 1 AS id, c.job_master_id, c.job_sub_id, c.user_id, c.process_code,
       'FAIL' AS state, '0' AS reject_state, c.reject_reason, c.state AS old_state,
       m.current_state AS old_master_state
FROM queue_candidates c JOIN job_masters m ON m.id = c.job_master_id
WHERE c.is_first AND c.project_type_code = 'A' AND c.reject_reason IN ('MANIFEST', 'LANGUAGE')
