-- uses: accepted_jobs, heard_clips
WITH failing AS (
    SELECT DISTINCT job_master_id, url, error_code
    FROM accepted_jobs JOIN heard_clips USING (job_master_id)
    WHERE error_code IS NOT NULL
)
SELECT url, error_code, count(*) AS job_cnt, count(*) FILTER (cause_cnt = 1) AS only_cause_cnt
FROM (SELECT *, count(*) OVER (PARTITION BY job_master_id) AS cause_cnt FROM failing)
WHERE url IS NOT NULL
GROUP BY ALL
