-- The complete operation that answers each URL and language.
-- uses: operation_results
SELECT url, language_code, operation_id, done_at, stt_text
FROM operation_results
WHERE status = 'COMPLETE'
QUALIFY row_number() OVER (PARTITION BY url, language_code ORDER BY done_at, operation_id) = 1
