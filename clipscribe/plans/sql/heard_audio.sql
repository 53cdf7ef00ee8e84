-- What the tone recognizer hears in each stored file; null where it fails.
SELECT url, octet_length(content) AS audio_bytes, sha256(content) AS audio_sha256,
       CASE WHEN octet_length(content) >= 44 AND content[1:4] = 'RIFF'::BLOB
                 AND hex(content[23:28]) = '0100803E0000' AND hex(content[35:36]) = '1000'
            THEN try(decode(unhex(coalesce(array_to_string(list_filter(
                regexp_extract_all(substr(hex(content), 89), '(..).{0,30}', 1),
                lambda byte: byte != '00'), ''), ''))))
       END AS heard
FROM audio_files
WHERE content IS NOT NULL
