-- uses: usable_changes
WITH turns AS (
    SELECT * FROM usable_changes
    WINDOW job AS (PARTITION BY job_master_id, job_sub_id ORDER BY changed_at, change_id)
    QUALIFY op = 'DELETE' OR lag(op, 1, 'DELETE') OVER job = 'DELETE'
         OR state IS DISTINCT FROM lag(state) OVER job
         OR user_id IS DISTINCT FROM lag(user_id) OVER job
)
SELECT change_id, job_master_id, job_sub_id, state, user_id, changed_at AS valid_from,
       lead(changed_at) OVER (PARTITION BY job_master_id, job_sub_id ORDER BY place DESC)
           AS valid_to
FROM turns
QUALIFY op != 'DELETE'
