WITH attempts AS (
    SELECT state, row_number() OVER job AS attempt_no
    FROM job_sub_histories
    WHERE process_code = 'STT' AND state IN ('COMPLETE', 'FAIL')
    WINDOW job AS (PARTITION BY job_master_id, job_sub_id ORDER BY id)
    QUALIFY id = coalesce(min(id) FILTER (state = 'COMPLETE') OVER job, id)
), rates AS (
    SELECT attempt_no, count(*) AS job_cnt, count(*) FILTER (state = 'COMPLETE') AS success_cnt,
           success_cnt / job_cnt AS success_rate
    FROM attempts GROUP BY attempt_no
)
SELECT *, 1 - product(1 - success_rate) OVER (ORDER BY attempt_no) AS cumulative_success FROM rates
