WITH marked AS (
    SELECT *, count(*) FILTER (state = 'COMPLETE')
              OVER (PARTITION BY job_master_id, job_sub_id ORDER BY id DESC) AS later_successes
    FROM job_sub_histories
), streaks AS (
    SELECT job_master_id, job_sub_id, count(*) AS fail_cnt,
           count(*) FILTER (later_successes = 0) AS fail_streak
    FROM marked WHERE state = 'FAIL' GROUP BY ALL
)
SELECT k.job_master_id, k.job_sub_id, s.project_id, s.user_id, k.fail_cnt, k.fail_streak,
       (SELECT count(*) FROM job_subs o
        WHERE o.job_master_id = s.job_master_id AND o.id > s.id
          AND o.process_code = 'STT' AND o.state IN ('WAIT', 'FAIL')) AS starved_cnt
FROM job_subs s JOIN streaks k ON k.job_master_id = s.job_master_id AND k.job_sub_id = s.id
WHERE s.process_code = 'STT' AND s.state = 'FAIL' AND k.fail_streak >= 3
