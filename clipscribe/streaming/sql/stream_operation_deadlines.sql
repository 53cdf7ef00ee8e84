WITH operations AS (
    SELECT operation_id, min(event_time) FILTER (kind = 'SUBMIT') AS submitted_at,
           min(event_time) FILTER (kind = 'DONE') AS done_at,
           count(DISTINCT event_id) FILTER (kind = 'POLL') AS poll_cnt
    FROM recognition_events GROUP BY ALL
)
SELECT *, CASE WHEN done_at <= submitted_at + INTERVAL 600 SECOND THEN 'ON_TIME'
               WHEN done_at IS NOT NULL THEN 'LATE'
               WHEN submitted_at + INTERVAL 600 SECOND
                    < (SELECT max(event_time) FROM recognition_events) THEN 'TIMED_OUT'
               ELSE 'RUNNING' END AS verdict
FROM operations WHERE submitted_at IS NOT NULL
