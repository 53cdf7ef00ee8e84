-- uses: usable_changes
SELECT project_id, document_id, section_id, user_id, count(*) AS job_cnt,
       count(*) FILTER (state = 'COMPLETE') AS complete_cnt,
       count(*) FILTER (state = 'FAIL') AS fail_cnt, complete_cnt = job_cnt AS is_complete
FROM usable_changes
WHERE place = 1 AND op != 'DELETE' AND process_code = 'STT' AND project_id IS NOT NULL
  AND document_id IS NOT NULL AND section_id IS NOT NULL AND user_id IS NOT NULL
GROUP BY project_id, document_id, section_id, user_id
