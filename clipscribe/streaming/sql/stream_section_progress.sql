WITH seen AS (
    SELECT project_id, document_id, section_id, segment_id, count(*) AS masters,
           bool_and(coalesce(current_state, '') = 'COMPLETE') AS done
    FROM job_masters WHERE process_code = 'STT' AND segment_id IS NOT NULL GROUP BY ALL
)
SELECT g.project_id, g.document_id, g.section_id, sum(masters)::BIGINT AS master_cnt,
       count(*) AS seen_cnt, count(*) FILTER (done) AS done_cnt,
       done_cnt > 0 AND done_cnt = coalesce(c.segment_count, 0) AS is_complete
FROM seen g
JOIN sections c
  ON c.project_id = g.project_id AND c.document_id = g.document_id AND c.id = g.section_id
GROUP BY g.project_id, g.document_id, g.section_id, c.segment_count
