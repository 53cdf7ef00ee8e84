-- uses: manifest_clips, parse_manifests
SELECT url, owner_id, uploaded_at, coalesce(octet_length(content), 0) AS audio_bytes
FROM audio_files a
WHERE uploaded_at < TIMESTAMP '2029-12-25'
  AND NOT EXISTS (SELECT 1 FROM manifest_clips c WHERE c.url = a.url)
  AND NOT EXISTS (SELECT 1 FROM parse_manifests m WHERE m.recording_url = a.url)
