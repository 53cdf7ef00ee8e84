-- uses: accepted_jobs, master_outcomes
SELECT job_master_id, job_sub_id, o.state, o.value
FROM accepted_jobs JOIN master_outcomes o USING (job_master_id)
