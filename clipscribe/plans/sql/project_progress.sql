WITH per_segment AS (
    SELECT g.project_id, g.document_id, g.section_id, g.id, count(m.id) AS masters,
           bool_and(coalesce(m.current_state, '') = 'COMPLETE') AS transcribed,
           bool_or(m.current_state = 'FAIL') AS failing
    FROM segments g
    LEFT JOIN job_masters m
           ON m.project_id = g.project_id AND m.document_id = g.document_id
          AND m.section_id = g.section_id AND m.segment_id = g.id AND m.process_code = 'STT'
    GROUP BY ALL
)
SELECT CASE grouping(document_id, section_id)
            WHEN 0 THEN 'SECTION' WHEN 1 THEN 'DOCUMENT' ELSE 'PROJECT' END AS grain,
       project_id, document_id, section_id, count(*) AS segment_cnt,
       count(*) FILTER (transcribed) AS transcribed_cnt, count(*) FILTER (failing) AS failing_cnt,
       count(*) FILTER (masters = 0) AS unplanned_cnt, sum(masters)::BIGINT AS master_cnt,
       transcribed_cnt / segment_cnt AS done_share
FROM per_segment
GROUP BY project_id, ROLLUP (document_id, section_id)
