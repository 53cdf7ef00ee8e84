WITH orphans (child_table, parent_table, key_values, named) AS (
    SELECT 'sections', 'projects', concat_ws('/', c.project_id, c.document_id, c.id), [c.project_id]
    FROM sections c ANTI JOIN projects p ON p.id = c.project_id
    UNION ALL
    SELECT 'job_masters', 'projects', c.id::VARCHAR, [c.project_id]
    FROM job_masters c ANTI JOIN projects p ON p.id = c.project_id
    UNION ALL
    SELECT 'segments', 'sections', concat_ws('/', c.project_id, c.document_id, c.section_id, c.id),
           [c.project_id, c.document_id, c.section_id]
    FROM segments c ANTI JOIN sections p
      ON p.project_id = c.project_id AND p.document_id = c.document_id AND p.id = c.section_id
    UNION ALL
    SELECT 'section_users', 'sections',
           concat_ws('/', c.project_id, c.document_id, c.section_id, c.user_id, c.process_code),
           [c.project_id, c.document_id, c.section_id]
    FROM section_users c ANTI JOIN sections p
      ON p.project_id = c.project_id AND p.document_id = c.document_id AND p.id = c.section_id
    UNION ALL
    SELECT 'job_masters', 'segments', c.id::VARCHAR,
           [c.project_id, c.document_id, c.section_id, c.segment_id]
    FROM job_masters c ANTI JOIN segments p
      ON p.project_id = c.project_id AND p.document_id = c.document_id
     AND p.section_id = c.section_id AND p.id = c.segment_id
    UNION ALL
    SELECT 'job_masters', 'job_masters', c.id::VARCHAR, [c.pre_job_id]
    FROM job_masters c ANTI JOIN job_masters p ON p.id = c.pre_job_id
    WHERE c.pre_job_id IS NOT NULL
    UNION ALL
    SELECT 'job_subs', 'job_masters', concat_ws('/', c.job_master_id, c.id), [c.job_master_id]
    FROM job_subs c ANTI JOIN job_masters p ON p.id = c.job_master_id
    UNION ALL
    SELECT 'job_sub_results', 'job_subs', concat_ws('/', c.job_master_id, c.job_sub_id),
           [c.job_master_id, c.job_sub_id]
    FROM job_sub_results c
    ANTI JOIN job_subs p ON p.job_master_id = c.job_master_id AND p.id = c.job_sub_id
    UNION ALL
    SELECT 'job_sub_histories', 'job_subs', concat_ws('/', c.job_master_id, c.job_sub_id, c.id),
           [c.job_master_id, c.job_sub_id]
    FROM job_sub_histories c
    ANTI JOIN job_subs p ON p.job_master_id = c.job_master_id AND p.id = c.job_sub_id
)
SELECT child_table, parent_table, key_values AS row_key,
       if(list_count(named) < len(named), 'NULL_REFERENCE', 'NO_PARENT') AS problem
FROM orphans
