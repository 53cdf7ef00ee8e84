-- The clips that the jobs of each master have to transcribe.
-- uses: master_inputs, manifest_entries
SELECT i.job_master_id, i.language_code, e.pos, e.clip_index, e.url
FROM master_inputs i
JOIN manifest_entries e ON e.job_master_id = i.pre_job_id AND e.job_sub_id = i.pre_sub_id
