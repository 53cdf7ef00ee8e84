-- uses: transcript_coverage, transcript_entries, master_clips, audio_format_check
WITH timed AS (
    SELECT job_master_id, job_sub_id, pos, stt_text, duration_ms, same_order,
           if(same_order AND bool_and(duration_ms IS NOT NULL) OVER job,
              sum(duration_ms) OVER job, NULL) AS end_ms
    FROM transcript_entries
    LEFT JOIN transcript_coverage USING (job_master_id, job_sub_id)
    LEFT JOIN master_clips USING (job_master_id, pos)
    LEFT JOIN audio_format_check USING (url)
    WINDOW job AS (PARTITION BY job_master_id, job_sub_id ORDER BY pos)
)
SELECT job_master_id, job_sub_id, pos, end_ms - duration_ms AS start_ms, end_ms, stt_text,
       CASE WHEN same_order IS NULL THEN 'NO_MANIFEST'
            WHEN NOT same_order THEN 'OTHER_CLIPS'
            WHEN end_ms IS NULL THEN 'AUDIO' END AS untimed
FROM timed
