-- Complete transcription jobs whose result is a JSON array.
SELECT * EXCLUDE (doc), json_extract(doc, '$[*]') AS entries
FROM (SELECT s.* EXCLUDE (id), r.job_sub_id, r.value,
             CASE WHEN json_valid(r.value) THEN r.value::JSON END AS doc
      FROM job_subs s
      JOIN job_sub_results r ON r.job_master_id = s.job_master_id AND r.job_sub_id = s.id
      WHERE s.process_code = 'STT' AND s.state = 'COMPLETE')
WHERE json_type(doc) = 'ARRAY'
