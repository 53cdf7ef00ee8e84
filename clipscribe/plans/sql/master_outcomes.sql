-- What transcribing gives for any job of a master with a readable manifest and a known language.
-- uses: master_inputs, heard_clips
WITH joined AS (
    SELECT job_master_id, count(error_code) AS error_cnt,
           string_agg(json_object('index', clip_index, 'sttText', stt_text), ',' ORDER BY pos)
               AS text
    FROM heard_clips GROUP BY ALL
)
SELECT job_master_id,
       CASE WHEN clip_cnt IS NULL OR error_cnt > 0 THEN 'FAIL' ELSE 'COMPLETE' END AS state,
       CASE WHEN clip_cnt IS NULL OR error_cnt > 0 THEN 'ERROR'
            ELSE list_reduce(
                ['<', '>', '&', '=', '''', chr(8232), chr(8233)],
                lambda json, c: replace(json, c, printf('\u%04x', unicode(c))),
                '[' || coalesce(text, '') || ']')
       END AS value
FROM master_inputs LEFT JOIN joined USING (job_master_id)
WHERE readable AND language_code IS NOT NULL
