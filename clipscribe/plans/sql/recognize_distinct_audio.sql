-- uses: accepted_jobs, heard_clips
SELECT audio_sha256, c.language_code, count(*) AS clip_cnt, count(DISTINCT url) AS url_cnt,
       error_code IS NOT NULL AS failed, stt_text
FROM accepted_jobs JOIN heard_clips c USING (job_master_id)
WHERE audio_sha256 IS NOT NULL
GROUP BY ALL
