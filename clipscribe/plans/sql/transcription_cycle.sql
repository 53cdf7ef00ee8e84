-- uses: accepted_jobs, transcribe_jobs, history_written_by_cycle
WITH done_segments AS (
    SELECT g.project_id, g.document_id, g.section_id, g.id
    FROM segments g
    JOIN job_masters m USING (project_id, document_id, section_id)
    LEFT JOIN transcribe_jobs t ON t.job_master_id = m.id
    WHERE m.segment_id = g.id AND m.process_code = 'STT'
      AND g.current_process = 'STT' AND g.current_state = 'WAIT'
    GROUP BY ALL HAVING bool_and(coalesce(t.state, m.current_state, '') = 'COMPLETE')
), done_sections AS (
    SELECT c.project_id, c.document_id, c.id, c.segment_count
    FROM segments g
    LEFT JOIN (SELECT *, true AS promoted FROM done_segments) d
         USING (project_id, document_id, section_id, id)
    JOIN sections c
      ON c.project_id = g.project_id AND c.document_id = g.document_id AND c.id = g.section_id
    WHERE g.current_process = 'STT' AND (g.current_state = 'COMPLETE' OR d.promoted)
      AND c.current_process = 'STT' AND c.current_state = 'WAIT'
    GROUP BY ALL HAVING count(*) = c.segment_count
), done_assignees AS (
    SELECT u.project_id, u.document_id, u.section_id, u.user_id
    FROM section_users u
    JOIN job_subs s USING (project_id, document_id, section_id, user_id, process_code)
    LEFT JOIN transcribe_jobs t ON t.job_master_id = s.job_master_id AND t.job_sub_id = s.id
    WHERE u.process_code = 'STT' AND u.current_state = 'WAIT'
    GROUP BY ALL HAVING bool_and(coalesce(t.state, s.state, '') = 'COMPLETE')
), stamped (table_name, row_key, state, reject_state, value) AS (
    SELECT 'job_subs', concat_ws('/', job_master_id, t.job_sub_id), t.state, a.reject_state, NULL
    FROM transcribe_jobs t JOIN accepted_jobs a USING (job_master_id)
    UNION ALL
    SELECT 'job_masters', job_master_id::VARCHAR, state, NULL, NULL FROM transcribe_jobs
    UNION ALL
    SELECT 'job_sub_results', concat_ws('/', job_master_id, job_sub_id), NULL, NULL, value
    FROM transcribe_jobs
    UNION ALL
    SELECT 'segments', concat_ws('/', project_id, document_id, section_id, id), 'COMPLETE',
           NULL, NULL
    FROM done_segments
    UNION ALL
    SELECT 'sections', concat_ws('/', project_id, document_id, id), 'COMPLETE', NULL, NULL
    FROM done_sections
    UNION ALL
    SELECT 'section_users', concat_ws('/', project_id, document_id, section_id, user_id, 'STT'),
           'COMPLETE', NULL, NULL
    FROM done_assignees
)
SELECT *, TIMESTAMP '2030-01-01' AS updated_datetime FROM stamped
UNION ALL
SELECT 'job_sub_histories', concat_ws('/', job_master_id, job_sub_id, id), state, reject_state,
       NULL, NULL
FROM history_written_by_cycle
