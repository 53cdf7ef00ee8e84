WITH steps AS (
    SELECT job_master_id, job_sub_id, coalesce(state, 'UNKNOWN') AS to_state,
           lag(coalesce(state, 'UNKNOWN'), 1, 'WAIT')
               OVER (PARTITION BY job_master_id, job_sub_id ORDER BY id) AS from_state
    FROM job_sub_histories WHERE process_code = 'STT'
)
SELECT from_state, to_state, count(*) AS transition_cnt,
       count(DISTINCT (job_master_id, job_sub_id)) AS job_cnt,
       count(*) / sum(count(*)) OVER (PARTITION BY from_state) AS from_share,
       (from_state IN ('WAIT', 'FAIL') AND to_state = 'PROGRESS')
           OR (from_state = 'PROGRESS' AND to_state IN ('COMPLETE', 'FAIL')) AS expected
FROM steps GROUP BY from_state, to_state
