SELECT c.project_id, c.document_id, c.id AS section_id, c.segment_count, count(g.id) AS actual_cnt,
       count(*) FILTER (g.current_process = 'STT' AND g.current_state = 'COMPLETE') AS done_cnt,
       CASE WHEN c.segment_count IS NULL THEN 'UNDECLARED'
            WHEN c.segment_count NOT BETWEEN 1 AND actual_cnt THEN 'NEVER'
            WHEN c.segment_count < actual_cnt THEN 'EARLY'
            ELSE 'OK' END AS verdict
FROM sections c
LEFT JOIN segments g
       ON g.project_id = c.project_id AND g.document_id = c.document_id AND g.section_id = c.id
GROUP BY c.project_id, c.document_id, c.id, c.segment_count
