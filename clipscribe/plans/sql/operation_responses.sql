-- Each operation's earliest DONE message, with the first alternative of each of its results.
SELECT operation_id, event_time AS done_at, error_code, results,
       list_transform(coalesce(results, []), lambda r: r.alternatives[1].transcript) AS parts
FROM recognition_events
WHERE kind = 'DONE'
QUALIFY row_number() OVER (PARTITION BY operation_id ORDER BY event_time, event_id) = 1
