WITH durations AS (
    SELECT project_id, process_code, count(*) AS job_cnt,
           list_sort(list((epoch_us(updated_datetime) - epoch_us(created_datetime)) // 1000000))
               AS ascending
    FROM job_subs
    WHERE state = 'COMPLETE' AND project_id IS NOT NULL AND process_code IS NOT NULL
      AND updated_datetime >= created_datetime
    GROUP BY ALL
)
SELECT project_id, process_code, job_cnt,
       ascending[(job_cnt * 50 + 99) // 100] AS p50_seconds,
       ascending[(job_cnt * 90 + 99) // 100] AS p90_seconds,
       ascending[(job_cnt * 99 + 99) // 100] AS p99_seconds,
       ascending[job_cnt] AS max_seconds
FROM durations
