-- uses: counted_jobs
WITH granted AS (
    SELECT DISTINCT job_master_id, job_sub_id, true AS failed
    FROM fail_requests
    ANTI JOIN (SELECT * FROM counted_jobs WHERE id_taken) USING (job_master_id, job_sub_id)
), masters AS (
    SELECT *, id IN (SELECT job_master_id FROM granted) AS failed FROM job_masters
)
SELECT s.job_master_id, s.job_sub_id, if(g.failed, 'FAIL', s.state) AS state,
       if(g.failed, TIMESTAMP '2030-01-01', s.updated_datetime) AS updated_datetime,
       if(m.failed, 'FAIL', m.current_state) AS master_state,
       if(m.failed, TIMESTAMP '2030-01-01', m.updated_datetime) AS master_updated,
       s.history_cnt + if(g.failed, 1, 0) AS history_cnt,
       if(g.failed, s.history_cnt + 1, NULL) AS fail_id
FROM counted_jobs s
LEFT JOIN granted g USING (job_master_id, job_sub_id)
LEFT JOIN masters m ON m.id = s.job_master_id
