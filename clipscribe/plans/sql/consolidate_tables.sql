SELECT 'projects' AS table_name, count(*) AS row_cnt FROM projects
UNION ALL SELECT 'sections', count(*) FROM sections
UNION ALL SELECT 'segments', count(*) FROM segments
UNION ALL SELECT 'section_users', count(*) FROM section_users
UNION ALL SELECT 'job_masters', count(*) FROM job_masters
UNION ALL SELECT 'job_subs', count(*) FROM job_subs
UNION ALL SELECT 'job_sub_results', count(*) FROM job_sub_results
UNION ALL SELECT 'job_sub_histories', count(*) FROM job_sub_histories
