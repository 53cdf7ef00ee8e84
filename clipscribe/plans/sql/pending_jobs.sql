-- uses: queue_candidates
SELECT job_master_id, job_sub_id, process_code, user_id, pre_job_id, state, reject_state,
       reject_comment, project_id, section_id, segment_id, created_datetime, updated_datetime,
       manifest_text AS value, to_lang, project_type_code, history_cnt
FROM queue_candidates
WHERE is_first AND project_type_code = 'A'
