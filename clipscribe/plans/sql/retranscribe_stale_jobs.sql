-- uses: master_inputs, master_outcomes
SELECT r.job_master_id, r.job_sub_id, coalesce(o.state, 'REJECTED') AS outcome,
       r.value AS old_value, if(o.state = 'COMPLETE', o.value, r.value) AS value,
       if(o.state = 'COMPLETE', TIMESTAMP '2030-01-01', r.updated_datetime) AS result_updated
FROM job_subs s
JOIN job_sub_results r ON r.job_master_id = s.job_master_id AND r.job_sub_id = s.id
JOIN master_inputs i ON i.job_master_id = s.job_master_id
LEFT JOIN master_outcomes o ON o.job_master_id = s.job_master_id
WHERE s.process_code = 'STT' AND s.state = 'COMPLETE' AND i.manifest_updated > r.updated_datetime
