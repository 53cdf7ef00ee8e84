-- uses: readable_manifests
SELECT r.job_master_id, r.job_sub_id,
       CASE WHEN p.job_master_id IS NULL THEN 'UNREADABLE'
            WHEN p.entries IS NULL THEN 'NO_LIST'
            WHEN len(p.entries) = 0 THEN 'EMPTY'
            ELSE 'OK' END AS status,
       len(p.entries) AS clip_cnt, p.record_time, p.recording_url
FROM job_sub_results r
JOIN job_masters m ON m.id = r.job_master_id AND m.process_code = 'REC'
LEFT JOIN readable_manifests p ON p.job_master_id = r.job_master_id AND p.job_sub_id = r.job_sub_id
