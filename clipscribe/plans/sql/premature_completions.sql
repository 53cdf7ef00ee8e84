-- uses: parent_tallies
SELECT * EXCLUDE (current_state) FROM parent_tallies
WHERE current_state = 'COMPLETE' AND (done_cnt = 0 OR done_cnt IS DISTINCT FROM expected_cnt)
