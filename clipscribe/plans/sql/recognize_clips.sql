-- uses: accepted_jobs, heard_clips
SELECT job_master_id, job_sub_id, pos, clip_index, c.language_code, stt_text, error_code
FROM accepted_jobs JOIN heard_clips c USING (job_master_id)
