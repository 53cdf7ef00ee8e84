-- Every segment, section and assignee in transcription, with its expected and done children.
SELECT 'segments' AS table_name, g.project_id, g.document_id, g.section_id, g.id AS member_id,
       g.current_state, count(m.id) AS expected_cnt,
       count(*) FILTER (m.current_state = 'COMPLETE') AS done_cnt
FROM segments g
LEFT JOIN job_masters m
       ON m.project_id = g.project_id AND m.document_id = g.document_id
      AND m.section_id = g.section_id AND m.segment_id = g.id AND m.process_code = 'STT'
WHERE g.current_process = 'STT'
GROUP BY ALL
UNION ALL
SELECT 'sections', c.project_id, c.document_id, c.id, c.id, c.current_state, c.segment_count,
       count(g.id)
FROM sections c
LEFT JOIN segments g
       ON g.project_id = c.project_id AND g.document_id = c.document_id AND g.section_id = c.id
      AND g.current_process = 'STT' AND g.current_state = 'COMPLETE'
WHERE c.current_process = 'STT'
GROUP BY ALL
UNION ALL
SELECT 'section_users', project_id, document_id, section_id, user_id, u.current_state,
       count(s.id), count(*) FILTER (s.state = 'COMPLETE')
FROM section_users u
LEFT JOIN job_subs s USING (project_id, document_id, section_id, user_id, process_code)
WHERE process_code = 'STT'
GROUP BY ALL
