-- uses: stored_transcripts
SELECT project_id, job_master_id, job_sub_id,
       (row_number() OVER (project ORDER BY sha256(job_master_id || '/' || job_sub_id)))::INT
           AS draw_no,
       count(*) OVER project AS population_cnt,
       population_cnt / least(population_cnt, 20) AS weight, value
FROM stored_transcripts
WHERE project_id IS NOT NULL AND len(entries) > 0
WINDOW project AS (PARTITION BY project_id)
QUALIFY draw_no <= 20
