-- uses: accepted_jobs, heard_clips
SELECT job_master_id, job_sub_id, pos, url, nullif(error_code, 'RECOGNIZER') AS error_code,
       audio_bytes, audio_sha256
FROM accepted_jobs JOIN heard_clips USING (job_master_id)
