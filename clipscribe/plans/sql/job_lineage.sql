-- Chains are walked down from their starts; a master that no walk reaches is on or behind a circle.
WITH RECURSIVE walks AS (
    SELECT m.id, m.process_code, if(m.pre_job_id IS NULL, 'ROOT', 'DANGLING') AS chain_end,
           m.id AS root_id, 0::BIGINT AS depth, 0::BIGINT AS earlier_stt_cnt
    FROM job_masters m ANTI JOIN job_masters p ON p.id = m.pre_job_id
    UNION ALL
    SELECT m.id, m.process_code, w.chain_end, w.root_id, w.depth + 1,
           w.earlier_stt_cnt + if(w.process_code = 'STT', 1, 0)
    FROM walks w JOIN job_masters m ON m.pre_job_id = w.id
)
SELECT id AS job_master_id, coalesce(chain_end, 'LOOP') AS chain_end,
       root_id, depth, earlier_stt_cnt
FROM job_masters LEFT JOIN walks USING (id)
