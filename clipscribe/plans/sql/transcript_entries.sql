-- uses: stored_transcripts
SELECT job_master_id, job_sub_id, (n - 1)::INT AS pos,
       coalesce(json_extract_string(e, '$.index')::INT, 0) AS clip_index,
       coalesce(json_extract_string(e, '$.sttText'), '') AS stt_text, length(stt_text) AS char_cnt
FROM (SELECT job_master_id, job_sub_id, unnest(entries) AS e, generate_subscripts(entries, 1) AS n
      FROM stored_transcripts)
