-- uses: fetch_clip_audio
SELECT DISTINCT sha256(url)[1:2] || '/' || sha256(url) || '.wav' AS file_name, url, audio_bytes
FROM fetch_clip_audio
WHERE error_code IS NULL
