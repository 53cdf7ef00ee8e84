-- uses: manifest_entries
SELECT * FROM manifest_entries
WHERE job_master_id IN (SELECT id FROM job_masters WHERE process_code = 'REC')
