WITH jobs AS (
    SELECT *, (epoch_us(TIMESTAMP '2030-01-01') - epoch_us(created_datetime)) / 86400e6 AS age_days
    FROM job_subs
    WHERE process_code = 'STT' AND state IN ('WAIT', 'PROGRESS', 'FAIL') AND project_id IS NOT NULL
)
SELECT project_id,
       CASE WHEN age_days < 1 THEN 'DAY' WHEN age_days < 7 THEN 'WEEK'
            WHEN age_days < 30 THEN 'MONTH' WHEN age_days >= 30 THEN 'OLDER'
            ELSE 'UNKNOWN' END AS age_band,
       count(*) FILTER (state = 'WAIT') AS wait_cnt,
       count(*) FILTER (state = 'PROGRESS') AS progress_cnt,
       count(*) FILTER (state = 'FAIL') AS fail_cnt,
       count(DISTINCT user_id) AS user_cnt, min(created_datetime) AS oldest_created
FROM jobs GROUP BY ALL
