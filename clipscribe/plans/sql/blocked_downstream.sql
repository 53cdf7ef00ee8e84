WITH RECURSIVE below AS (
    SELECT id AS failed_id, id, 0::BIGINT AS depth, false AS blocked
    FROM job_masters WHERE process_code = 'STT' AND current_state = 'FAIL'
    UNION ALL
    SELECT b.failed_id, m.id, b.depth + 1, m.current_state IS DISTINCT FROM 'COMPLETE'
    FROM below b JOIN job_masters m ON m.pre_job_id = b.id AND m.id != b.failed_id
)
SELECT b.failed_id AS job_master_id, count(DISTINCT b.id) - 1 AS descendant_cnt,
       count(DISTINCT b.id) FILTER (b.blocked) AS blocked_cnt,
       count(DISTINCT s.user_id) FILTER (b.blocked) AS blocked_user_cnt, max(b.depth) AS max_depth
FROM below b LEFT JOIN job_subs s ON s.job_master_id = b.id
GROUP BY b.failed_id
