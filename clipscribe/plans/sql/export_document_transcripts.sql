-- uses: stored_transcripts, transcript_entries
WITH newest AS (
    SELECT project_id, document_id, section_id, segment_id, job_master_id, job_sub_id
    FROM stored_transcripts
    WHERE project_id IS NOT NULL AND document_id IS NOT NULL
      AND section_id IS NOT NULL AND segment_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY project_id, document_id, section_id, segment_id
                               ORDER BY job_master_id DESC, job_sub_id DESC) = 1
), lines AS (
    SELECT project_id, document_id, section_id, segment_id,
           coalesce(string_agg(nullif(stt_text, ''), ' ' ORDER BY pos), '') AS line
    FROM newest LEFT JOIN transcript_entries USING (job_master_id, job_sub_id)
    GROUP BY ALL
)
SELECT project_id, document_id, count(*) AS segment_cnt,
       (sum(length(line)) + count(*) - 1)::BIGINT AS char_cnt,
       string_agg(line, chr(10) ORDER BY section_id, segment_id) AS document_text
FROM lines GROUP BY ALL
