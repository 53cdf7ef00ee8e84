-- The clips of every readable manifest.
-- uses: readable_manifests
SELECT job_master_id, job_sub_id, (n - 1)::INT AS pos,
       coalesce(try_cast(json_extract_string(e, '$.index') AS INT), 0) AS clip_index,
       json_extract_string(e, '$.audioFile.filePath') AS url,
       json_extract_string(e, '$.audioFile.storageFileName') AS file_name,
       json_extract_string(e, '$.audioFile.originFileName') AS origin_name,
       json_extract_string(e, '$.audioFile.fileSize') AS file_size
FROM (SELECT job_master_id, job_sub_id, unnest(entries) AS e, generate_subscripts(entries, 1) AS n
      FROM readable_manifests)
