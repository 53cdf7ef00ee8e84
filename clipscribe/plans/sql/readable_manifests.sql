-- Every result that reads as a manifest, once comments are gone and all names are quoted.
WITH cleaned AS (
    SELECT job_master_id, job_sub_id, regexp_replace(
        regexp_replace(value, '("(?:[^"\\]|\\.)*")|/\*.*?\*/|//[^\n]*', '\1', 'gs'),
        '"((?:[^"\\]|\\.)*)"|([A-Za-z_]\w*)(\s*:)', '"\1\2"\3', 'gs') AS text
    FROM job_sub_results
), parsed AS (
    SELECT job_master_id, job_sub_id, CASE WHEN json_valid(text) THEN text::JSON END AS doc
    FROM cleaned
), listed AS (
    SELECT *, CASE WHEN json_type(doc, '$.audioResultBySegment') = 'ARRAY'
                   THEN json_extract(doc, '$.audioResultBySegment[*]') END AS entries
    FROM parsed
)
SELECT job_master_id, job_sub_id, entries,
       json_extract_string(doc, '$.recordTime') AS record_time,
       json_extract_string(doc, '$.audioFile.filePath') AS recording_url
FROM listed
WHERE json_type(doc) = 'OBJECT'
  AND coalesce(json_type(doc, '$.audioFile'), 'NULL') IN ('NULL', 'OBJECT')
  AND coalesce(json_type(doc, '$.audioResultBySegment'), 'NULL') IN ('NULL', 'ARRAY')
  AND coalesce(len(list_filter(entries, lambda e:
          coalesce(json_type(e), 'NULL') NOT IN ('NULL', 'OBJECT')
          OR coalesce(json_type(e, '$.audioFile'), 'NULL') NOT IN ('NULL', 'OBJECT')
          OR try_cast(coalesce(json_extract_string(e, '$.index'), '0') AS INT) IS NULL)), 0) = 0
