-- uses: master_inputs, master_clips, operation_results, first_answers
WITH failures AS (
    SELECT DISTINCT url, language_code, true AS failed FROM operation_results WHERE status = 'FAIL'
), clips AS (
    SELECT job_master_id, count(done_at) AS answered_cnt,
           count(*) FILTER (done_at IS NULL AND (url IS NULL OR failed)) AS failed_cnt,
           string_agg(json_object('index', clip_index, 'sttText', stt_text), ',' ORDER BY pos)
               AS text
    FROM master_clips
    LEFT JOIN first_answers USING (url, language_code)
    LEFT JOIN failures USING (url, language_code)
    GROUP BY ALL
), decided AS (
    SELECT job_master_id, s.id AS job_sub_id, text,
           CASE WHEN language_code IS NULL OR NOT readable THEN 'PROGRESS'
                WHEN clip_cnt IS NULL OR failed_cnt > 0 THEN 'FAIL'
                WHEN clip_cnt = coalesce(answered_cnt, 0) THEN 'COMPLETE'
                ELSE 'PROGRESS' END AS state
    FROM job_subs s
    LEFT JOIN master_inputs USING (job_master_id)
    LEFT JOIN clips USING (job_master_id)
    WHERE s.process_code = 'STT' AND s.state = 'PROGRESS'
)
SELECT job_master_id, job_sub_id, state,
       CASE state WHEN 'FAIL' THEN 'ERROR'
            WHEN 'COMPLETE' THEN list_reduce(
                ['<', '>', '&', '=', '''', chr(8232), chr(8233)],
                lambda json, c: replace(json, c, printf('\u%04x', unicode(c))),
                '[' || coalesce(text, '') || ']')
       END AS value
FROM decided
