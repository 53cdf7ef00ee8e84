-- uses: fetch_clip_audio
SELECT job_master_id, job_sub_id, count(*) AS needed_cnt, count(audio_bytes) AS arrived_cnt,
       sum(audio_bytes)::BIGINT AS arrived_bytes,
       if(arrived_cnt = needed_cnt, max(uploaded_at), NULL) AS ready_at
FROM (SELECT DISTINCT job_master_id, job_sub_id, url, audio_bytes FROM fetch_clip_audio)
LEFT JOIN audio_files USING (url)
WHERE url IS NOT NULL
GROUP BY job_master_id, job_sub_id
HAVING arrived_cnt > 0
