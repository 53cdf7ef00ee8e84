-- uses: usable_changes
SELECT job_master_id, job_sub_id, change_id, changed_at, process_code, user_id, state, reject_state
FROM usable_changes WHERE place = 1 AND op != 'DELETE'
