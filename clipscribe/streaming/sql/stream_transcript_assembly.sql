-- uses: finish_long_running_jobs, master_clips, first_answers
SELECT job_master_id, job_sub_id, count(*) AS clip_cnt, max(done_at) AS completed_at, value
FROM finish_long_running_jobs
JOIN master_clips USING (job_master_id)
JOIN first_answers USING (url, language_code)
WHERE state = 'COMPLETE'
GROUP BY ALL
