-- uses: usable_changes
WITH applied AS (
    SELECT c.*, c.job_sub_id AS id, if(s.id IS NULL, 'ADDED', 'REPLACED') AS merge_action
    FROM usable_changes c
    LEFT JOIN job_subs s ON s.job_master_id = c.job_master_id AND s.id = c.job_sub_id
    WHERE c.place = 1 AND (s.updated_datetime IS NULL OR s.updated_datetime <= c.changed_at)
)
SELECT *, 'KEPT' AS merge_action FROM job_subs ANTI JOIN applied USING (job_master_id, id)
UNION ALL
SELECT job_master_id, id, process_code, user_id, state, reject_state, reject_comment, project_id,
       document_id, section_id, segment_id, created_datetime, changed_at, merge_action
FROM applied WHERE op != 'DELETE'
