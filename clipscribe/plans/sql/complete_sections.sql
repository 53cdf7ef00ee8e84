-- uses: due_promotions
SELECT project_id, document_id, id, segment_count, current_process,
       if(child_cnt IS NULL, current_state, 'COMPLETE') AS current_state,
       if(child_cnt IS NULL, updated_datetime, TIMESTAMP '2030-01-01') AS updated_datetime
FROM sections
LEFT JOIN (SELECT *, member_id AS id FROM due_promotions WHERE table_name = 'sections')
     USING (project_id, document_id, id)
