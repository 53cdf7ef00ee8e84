-- Changes with a known operation and a whole key, each once; place 1 is a job's latest.
SELECT *, row_number() OVER (PARTITION BY job_master_id, job_sub_id
                             ORDER BY changed_at DESC, change_id DESC) AS place
FROM (SELECT DISTINCT * FROM job_sub_changes)
WHERE op IN ('INSERT', 'UPDATE', 'DELETE') AND job_master_id IS NOT NULL AND job_sub_id IS NOT NULL
