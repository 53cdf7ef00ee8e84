-- uses: stored_transcripts
WITH last_rows AS (
    SELECT * FROM job_sub_histories
    QUALIFY id = max(id) OVER (PARTITION BY job_master_id, job_sub_id)
)
SELECT * FROM (
    SELECT s.job_master_id, s.id AS job_sub_id, unnest([
        if(s.state IN ('WAIT', 'PROGRESS', 'COMPLETE', 'FAIL'), NULL, 'UNKNOWN_STATE'),
        if(s.state IS DISTINCT FROM if(h.id IS NULL, 'WAIT', h.state), 'HISTORY_DIFFERS', NULL),
        if(s.state = 'COMPLETE' AND t.job_sub_id IS NULL, 'NO_TRANSCRIPT', NULL),
        if(s.state = 'FAIL' AND coalesce(r.value, '') != 'ERROR', 'NO_ERROR_MARK', NULL),
        if(m.id IS NOT NULL AND (m.process_code IS DISTINCT FROM s.process_code
                                 OR m.project_id IS DISTINCT FROM s.project_id
                                 OR m.document_id IS DISTINCT FROM s.document_id
                                 OR m.section_id IS DISTINCT FROM s.section_id
                                 OR m.segment_id IS DISTINCT FROM s.segment_id),
           'MASTER_DIFFERS', NULL)]) AS problem, s.state
    FROM job_subs s
    LEFT JOIN job_masters m ON m.id = s.job_master_id
    LEFT JOIN last_rows h ON h.job_master_id = s.job_master_id AND h.job_sub_id = s.id
    LEFT JOIN job_sub_results r ON r.job_master_id = s.job_master_id AND r.job_sub_id = s.id
    LEFT JOIN stored_transcripts t ON t.job_master_id = s.job_master_id AND t.job_sub_id = s.id
    WHERE s.process_code = 'STT')
WHERE problem IS NOT NULL
