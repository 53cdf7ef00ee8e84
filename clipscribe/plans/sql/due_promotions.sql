-- The waiting parents whose children, as stored, are all done.
-- uses: parent_tallies
SELECT table_name, project_id, document_id, section_id, member_id, done_cnt AS child_cnt
FROM parent_tallies
WHERE current_state = 'WAIT' AND done_cnt > 0 AND done_cnt = expected_cnt
