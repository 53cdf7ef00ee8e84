-- The text or error of every clip of every master.
-- uses: master_clips, heard_audio
SELECT c.*, a.audio_bytes, a.audio_sha256,
       CASE WHEN a.heard = '' THEN '' ELSE c.language_code || ':' || a.heard END AS stt_text,
       CASE WHEN c.url IS NULL THEN 'NO_URL'
            WHEN a.url IS NULL THEN 'NOT_FOUND'
            WHEN a.heard IS NULL THEN 'RECOGNIZER' END AS error_code
FROM master_clips c
LEFT JOIN heard_audio a ON a.url = c.url
