-- uses: accepted_jobs, fetch_clip_audio
SELECT known_project_id AS project_id, language_code, count(DISTINCT job_master_id) AS job_cnt,
       count(pos) AS clip_cnt, count(error_code) AS missing_cnt,
       count(DISTINCT url) FILTER (error_code IS NULL) AS file_cnt,
       sum(greatest(coalesce(audio_bytes, 0) - 44, 0)) / 32000 AS audio_seconds
FROM accepted_jobs LEFT JOIN fetch_clip_audio USING (job_master_id)
GROUP BY known_project_id, language_code
