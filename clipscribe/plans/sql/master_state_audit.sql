SELECT m.id AS job_master_id, m.current_state,
       CASE WHEN count(s.id) = 0 THEN 'NO_JOBS'
            WHEN bool_and(coalesce(s.state, '') = 'COMPLETE') THEN 'COMPLETE'
            WHEN list_contains(list(s.state), 'PROGRESS') THEN 'PROGRESS'
            WHEN list_contains(list(s.state), 'FAIL') THEN 'FAIL'
            ELSE 'WAIT' END AS derived_state,
       count(s.id) AS job_cnt, count(*) FILTER (s.state = 'COMPLETE') AS complete_cnt
FROM job_masters m LEFT JOIN job_subs s ON s.job_master_id = m.id
WHERE m.process_code = 'STT'
GROUP BY m.id, m.current_state
HAVING m.current_state IS DISTINCT FROM derived_state
