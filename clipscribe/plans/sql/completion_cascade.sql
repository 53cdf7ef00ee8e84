-- uses: due_promotions, complete_segments
SELECT * FROM due_promotions WHERE table_name != 'sections'
UNION ALL
SELECT 'sections', c.project_id, c.document_id, c.id, c.id, c.segment_count
FROM sections c
JOIN complete_segments g
  ON g.project_id = c.project_id AND g.document_id = c.document_id AND g.section_id = c.id
WHERE g.current_process = 'STT' AND g.current_state = 'COMPLETE'
  AND c.current_process = 'STT' AND c.current_state = 'WAIT'
GROUP BY ALL HAVING count(*) = c.segment_count
