-- uses: queue_candidates, master_outcomes
SELECT t.project_type_code, count(c.job_sub_id) AS read_cnt, count(c.reject_reason) AS rejected_cnt,
       count(*) FILTER (o.state = 'COMPLETE') AS complete_cnt,
       count(*) FILTER (o.state = 'FAIL') AS fail_cnt, count(c.job_sub_id) = 0 AS no_work
FROM (SELECT DISTINCT project_type_code FROM projects WHERE project_type_code IS NOT NULL) t
LEFT JOIN queue_candidates c ON c.project_type_code = t.project_type_code AND c.is_first
LEFT JOIN master_outcomes o ON o.job_master_id = c.job_master_id AND c.reject_reason IS NULL
GROUP BY t.project_type_code
