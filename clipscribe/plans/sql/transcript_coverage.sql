-- uses: stored_transcripts, transcript_entries, master_inputs, master_clips
WITH jobs AS (
    SELECT job_master_id, job_sub_id, clip_cnt, len(entries) AS entry_cnt
    FROM stored_transcripts JOIN master_inputs USING (job_master_id)
    WHERE clip_cnt IS NOT NULL
), listed AS (
    SELECT job_master_id, job_sub_id, pos, clip_index
    FROM jobs JOIN master_clips USING (job_master_id)
), shared AS (
    SELECT job_master_id, job_sub_id, count(*) AS shared_cnt
    FROM (SELECT job_master_id, job_sub_id, clip_index FROM listed
          INTERSECT ALL
          SELECT job_master_id, job_sub_id, clip_index FROM transcript_entries)
    GROUP BY ALL
), aligned AS (
    SELECT job_master_id, job_sub_id, count(*) FILTER (e.clip_index = l.clip_index) AS aligned_cnt,
           count(*) FILTER (stt_text = '') AS blank_cnt
    FROM transcript_entries e LEFT JOIN listed l USING (job_master_id, job_sub_id, pos)
    GROUP BY ALL
)
SELECT job_master_id, job_sub_id, clip_cnt, entry_cnt,
       clip_cnt - coalesce(shared_cnt, 0) AS missing_cnt,
       entry_cnt - coalesce(shared_cnt, 0) AS surplus_cnt,
       clip_cnt = entry_cnt AND clip_cnt = coalesce(aligned_cnt, 0) AS same_order,
       coalesce(blank_cnt, 0) AS blank_cnt
FROM jobs
LEFT JOIN shared USING (job_master_id, job_sub_id)
LEFT JOIN aligned USING (job_master_id, job_sub_id)
