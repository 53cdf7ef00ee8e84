-- uses: heard_audio
SELECT url, audio_bytes, heard IS NULL AS failed,
       CASE WHEN heard = '' THEN '' ELSE 'en-US:' || heard END AS stt_text
FROM audio_files LEFT JOIN heard_audio USING (url)
