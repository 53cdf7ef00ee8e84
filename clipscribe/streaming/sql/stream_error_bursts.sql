WITH errors AS (
    SELECT *, event_time - lag(event_time) OVER (PARTITION BY error_code ORDER BY event_time) AS gap
    FROM (SELECT DISTINCT event_id, event_time, error_code, url FROM recognition_events
          WHERE kind = 'DONE' AND error_code IS NOT NULL)
), numbered AS (
    SELECT *, count(*) FILTER (gap >= INTERVAL 5 MINUTE)
              OVER (PARTITION BY error_code ORDER BY event_time) AS burst
    FROM errors
)
SELECT error_code, min(event_time) AS first_at, max(event_time) AS last_at, count(*) AS error_cnt,
       count(DISTINCT url) AS url_cnt, count(*) >= 10 AS is_outage
FROM numbered GROUP BY error_code, burst
