-- What the jobs of each master work from: its project's language and its manifest.
-- uses: language_codes, readable_manifests
SELECT m.id AS job_master_id, m.pre_job_id, p.id AS known_project_id, p.project_type_code,
       p.to_lang, l.language_code, r.job_sub_id AS pre_sub_id, r.value AS manifest_text,
       r.updated_datetime AS manifest_updated, d.job_master_id IS NOT NULL AS readable,
       len(d.entries) AS clip_cnt
FROM job_masters m
LEFT JOIN projects p ON p.id = m.project_id
LEFT JOIN language_codes l ON l.to_lang = p.to_lang
LEFT JOIN (SELECT * FROM job_sub_results
           QUALIFY job_sub_id = min(job_sub_id) OVER (PARTITION BY job_master_id)) r
       ON r.job_master_id = m.pre_job_id
LEFT JOIN readable_manifests d ON d.job_master_id = r.job_master_id AND d.job_sub_id = r.job_sub_id
