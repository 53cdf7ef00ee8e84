-- uses: due_promotions
SELECT project_id, document_id, section_id, user_id, process_code,
       if(child_cnt IS NULL, current_state, 'COMPLETE') AS current_state,
       if(child_cnt IS NULL, updated_datetime, TIMESTAMP '2030-01-01') AS updated_datetime
FROM section_users
LEFT JOIN (SELECT *, member_id AS user_id, 'STT' AS process_code
           FROM due_promotions WHERE table_name = 'section_users')
     USING (project_id, document_id, section_id, user_id, process_code)
