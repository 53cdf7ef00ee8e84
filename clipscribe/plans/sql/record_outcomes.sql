-- uses: transcribe_jobs, history_written_by_cycle
WITH history AS (
    SELECT * FROM history_written_by_cycle
    UNION ALL
    SELECT job_master_id, job_sub_id, id, state, reject_state
    FROM job_sub_histories ANTI JOIN history_written_by_cycle USING (job_master_id, job_sub_id, id)
), last_rows AS (
    SELECT *, count(*) OVER job AS history_cnt FROM history
    WINDOW job AS (PARTITION BY job_master_id, job_sub_id)
    QUALIFY id = max(id) OVER job
)
SELECT s.job_master_id, s.id AS job_sub_id, if(t.job_sub_id = s.id, t.state, s.state) AS state,
       if(t.job_sub_id = s.id, TIMESTAMP '2030-01-01', s.updated_datetime) AS updated_datetime,
       coalesce(t.state, m.current_state) AS master_state,
       if(t.job_sub_id = s.id, t.value, r.value) AS value,
       if(t.job_sub_id = s.id, TIMESTAMP '2030-01-01', r.updated_datetime) AS result_updated,
       coalesce(h.history_cnt, 0) AS history_cnt, h.state AS last_state,
       h.reject_state AS last_reject_state
FROM job_subs s
LEFT JOIN job_masters m ON m.id = s.job_master_id
LEFT JOIN transcribe_jobs t ON t.job_master_id = s.job_master_id
LEFT JOIN job_sub_results r ON r.job_master_id = s.job_master_id AND r.job_sub_id = s.id
LEFT JOIN last_rows h ON h.job_master_id = s.job_master_id AND h.job_sub_id = s.id
WHERE s.process_code = 'STT'
