WITH marked AS (
    SELECT *, min(id) FILTER (state IN ('COMPLETE', 'FAIL'))
              OVER (PARTITION BY user_id, process_code, job_master_id, job_sub_id) AS first_ending
    FROM job_sub_histories
    WHERE user_id IS NOT NULL AND process_code IS NOT NULL
)
SELECT user_id, process_code, count(DISTINCT (job_master_id, job_sub_id)) AS job_cnt,
       count(*) FILTER (state = 'PROGRESS') AS attempt_cnt,
       count(*) FILTER (state = 'COMPLETE') AS complete_cnt,
       count(*) FILTER (state = 'FAIL') AS fail_cnt,
       count(*) FILTER (state = 'COMPLETE' AND reject_state = '1') AS rejected_cnt,
       count(*) FILTER (state = 'COMPLETE' AND id = first_ending) AS first_try_cnt,
       fail_cnt / nullif(fail_cnt + complete_cnt, 0) AS fail_share
FROM marked GROUP BY user_id, process_code
