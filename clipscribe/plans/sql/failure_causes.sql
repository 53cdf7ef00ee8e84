-- uses: accepted_jobs, heard_clips
SELECT job_master_id, job_sub_id, 'NO_LIST' AS cause, NULL::INT AS pos, NULL::VARCHAR AS url,
       0::BIGINT AS failed_clip_cnt, 0::BIGINT AS discarded_clip_cnt
FROM accepted_jobs WHERE clip_cnt IS NULL
UNION ALL
SELECT job_master_id, job_sub_id, error_code, pos, url,
       count(error_code) OVER job, clip_cnt - count(error_code) OVER job
FROM accepted_jobs JOIN heard_clips USING (job_master_id)
WINDOW job AS (PARTITION BY job_master_id)
QUALIFY pos = min(pos) FILTER (error_code IS NOT NULL) OVER job
