-- uses: accepted_jobs
SELECT *, (sum(clip_cnt) OVER (ORDER BY job_master_id) - clip_cnt)::BIGINT AS clips_before,
       clips_before // 500 + 1 AS batch_no
FROM (SELECT job_master_id, job_sub_id, coalesce(clip_cnt, 0) AS clip_cnt FROM accepted_jobs)
