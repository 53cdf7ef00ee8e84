-- The jobs that a cycle for project type A runs.
-- uses: queue_candidates
SELECT * FROM queue_candidates
WHERE is_first AND project_type_code = 'A' AND reject_reason IS NULL
