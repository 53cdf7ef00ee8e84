-- uses: operation_responses
WITH ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY operation_id ORDER BY event_time, event_id) AS overall,
           row_number() OVER (PARTITION BY operation_id, kind ORDER BY event_time, event_id) AS nth
    FROM recognition_events
)
SELECT e.operation_id, e.url, coalesce(e.language_code, 'en-US') AS language_code,
       s.event_time AS submitted_at, s.audio_bytes, d.done_at,
       CASE WHEN d.done_at IS NULL THEN 'OPEN'
            WHEN d.error_code IS NOT NULL OR list_count(d.parts) < len(d.parts) THEN 'FAIL'
            ELSE 'COMPLETE' END AS status,
       CASE WHEN status = 'COMPLETE' THEN coalesce(array_to_string(d.parts, ''), '') END AS stt_text
FROM ranked e
LEFT JOIN ranked s ON s.operation_id = e.operation_id AND s.kind = 'SUBMIT' AND s.nth = 1
LEFT JOIN operation_responses d ON d.operation_id = e.operation_id
WHERE e.overall = 1
