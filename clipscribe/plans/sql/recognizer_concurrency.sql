-- The load can only peak when an operation starts or as an hour begins.
-- uses: operation_results
WITH runs AS (
    SELECT submitted_at, done_at FROM operation_results WHERE done_at > submitted_at
), instants AS (
    SELECT submitted_at AS instant FROM runs
    UNION
    SELECT unnest(range(date_trunc('hour', submitted_at), done_at, INTERVAL 1 HOUR)) FROM runs
), loads AS (
    SELECT instant, count(*) AS running, count(*) FILTER (submitted_at = instant) AS started
    FROM instants JOIN runs ON submitted_at <= instant AND instant < done_at
    GROUP BY ALL
)
SELECT date_trunc('hour', instant) AS hour_start, sum(started)::BIGINT AS started_cnt,
       max(running) AS peak_running, max(running) > 10 AS over_limit
FROM loads GROUP BY ALL
