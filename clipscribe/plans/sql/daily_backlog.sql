WITH jobs AS (
    SELECT project_id, created_datetime::DATE AS opened,
           CASE WHEN state IS DISTINCT FROM 'COMPLETE' THEN NULL
                WHEN updated_datetime >= created_datetime THEN updated_datetime::DATE
                ELSE opened END AS closed
    FROM job_subs
    WHERE process_code = 'STT' AND project_id IS NOT NULL AND created_datetime IS NOT NULL
), days AS (
    SELECT project_id,
           unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS work_date
    FROM (SELECT project_id, min(opened) AS first_day, max(coalesce(closed, opened)) AS last_day
          FROM jobs GROUP BY ALL)
)
SELECT project_id, work_date, count(*) FILTER (opened = work_date) AS opened_cnt,
       count(*) FILTER (closed = work_date) AS closed_cnt,
       count(*) FILTER (opened <= work_date) - count(*) FILTER (closed <= work_date) AS open_cnt
FROM days JOIN jobs USING (project_id)
GROUP BY ALL
