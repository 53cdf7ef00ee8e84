-- uses: pending_jobs
SELECT (n // 100 + 1)::INT AS page_no, (n % 100 + 1)::INT AS page_pos,
       job_master_id, job_sub_id, state, to_lang, history_cnt
FROM (SELECT *, row_number() OVER (ORDER BY job_master_id) - 1 AS n FROM pending_jobs)
WHERE n < 300
