-- uses: operation_results
WITH points AS (
    SELECT language_code, audio_bytes / 1000 AS kb,
           (epoch_us(done_at) - epoch_us(submitted_at)) / 1e6 AS seconds
    FROM operation_results
    WHERE status = 'COMPLETE' AND audio_bytes IS NOT NULL AND seconds BETWEEN 0 AND 600
), lines AS (
    SELECT language_code, regr_intercept(seconds, kb) AS base_seconds,
           regr_slope(seconds, kb) AS seconds_per_kb
    FROM points GROUP BY ALL HAVING count(*) >= 10 AND count(DISTINCT kb) > 1
)
SELECT language_code, count(*) AS operation_cnt, base_seconds, seconds_per_kb,
       sqrt(avg((seconds - base_seconds - seconds_per_kb * kb) ** 2)) AS rmse_seconds
FROM points LEFT JOIN lines USING (language_code)
GROUP BY ALL
