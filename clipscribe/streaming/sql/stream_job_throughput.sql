SELECT time_bucket(INTERVAL 10 MINUTE, changed_at) AS window_start, project_id,
       count(*) AS change_cnt, count(*) FILTER (state = 'PROGRESS') AS claim_cnt,
       count(*) FILTER (state = 'COMPLETE') AS complete_cnt,
       count(*) FILTER (state = 'FAIL') AS fail_cnt
FROM (SELECT DISTINCT * FROM job_sub_changes)
WHERE op IN ('INSERT', 'UPDATE') AND process_code = 'STT' AND project_id IS NOT NULL
  AND received_at <= changed_at + INTERVAL 1 HOUR
GROUP BY ALL
