-- uses: queue_candidates
WITH queued AS (SELECT * FROM queue_candidates WHERE project_type_code = 'A'),
open_segments AS (FROM segments WHERE current_process = 'STT' AND current_state = 'WAIT'),
open_sections AS (FROM sections WHERE current_process = 'STT' AND current_state = 'WAIT'),
open_assignees AS (FROM section_users WHERE process_code = 'STT' AND current_state = 'WAIT')
SELECT 'job_subs' AS table_name, concat_ws('/', job_master_id, id) AS row_key, state, reject_state,
       NULL::VARCHAR AS value, updated_datetime
FROM job_subs t
WHERE EXISTS (FROM queued q WHERE q.job_master_id = t.job_master_id AND q.job_sub_id = t.id)
   OR process_code = 'STT' AND EXISTS (
      FROM open_assignees p WHERE p.project_id = t.project_id AND p.document_id = t.document_id
                              AND p.section_id = t.section_id AND p.user_id = t.user_id)
UNION ALL
SELECT 'job_masters', id::VARCHAR, current_state, NULL, NULL, updated_datetime
FROM job_masters t
WHERE id IN (SELECT job_master_id FROM queued)
   OR process_code = 'STT' AND EXISTS (
      FROM open_segments p WHERE p.project_id = t.project_id AND p.document_id = t.document_id
                             AND p.section_id = t.section_id AND p.id = t.segment_id)
UNION ALL
SELECT 'job_sub_results', concat_ws('/', job_master_id, job_sub_id), NULL, NULL, value,
       updated_datetime
FROM job_sub_results t
WHERE job_master_id IN (SELECT pre_job_id FROM queued)
   OR EXISTS (FROM queued q WHERE q.job_master_id = t.job_master_id AND q.job_sub_id = t.job_sub_id)
UNION ALL
SELECT 'job_sub_histories', concat_ws('/', job_master_id, job_sub_id, id), state, reject_state,
       NULL, NULL
FROM job_sub_histories SEMI JOIN queued USING (job_master_id, job_sub_id)
UNION ALL
SELECT 'projects', id::VARCHAR, NULL, NULL, NULL, NULL
FROM projects WHERE id IN (SELECT known_project_id FROM queued)
UNION ALL
SELECT 'segments', concat_ws('/', project_id, document_id, section_id, id), current_state, NULL,
       NULL, updated_datetime
FROM segments t
WHERE current_process = 'STT' AND (current_state = 'WAIT' OR EXISTS (
      FROM open_sections p WHERE p.project_id = t.project_id AND p.document_id = t.document_id
                             AND p.id = t.section_id))
UNION ALL
SELECT 'sections', concat_ws('/', project_id, document_id, id), current_state, NULL, NULL,
       updated_datetime
FROM open_sections
UNION ALL
SELECT 'section_users', concat_ws('/', project_id, document_id, section_id, user_id, process_code),
       current_state, NULL, NULL, updated_datetime
FROM open_assignees
