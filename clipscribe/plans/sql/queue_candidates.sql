-- The pending jobs of all project types, siblings included, with any reason to reject them.
-- uses: counted_jobs, master_inputs
SELECT *, job_sub_id = min(job_sub_id) OVER (PARTITION BY job_master_id) AS is_first,
       CASE WHEN id_taken THEN 'HISTORY_ID'
            WHEN NOT readable THEN 'MANIFEST'
            WHEN language_code IS NULL THEN 'LANGUAGE' END AS reject_reason
FROM counted_jobs JOIN master_inputs USING (job_master_id)
WHERE process_code = 'STT' AND state IN ('WAIT', 'FAIL') AND pre_sub_id IS NOT NULL
