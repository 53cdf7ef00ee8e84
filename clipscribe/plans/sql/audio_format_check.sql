WITH files AS (
    SELECT url, coalesce(octet_length(content), 0) AS size, substr(hex(content), 89) AS body,
           CASE WHEN octet_length(content) >= 44 AND content[1:4] = 'RIFF'::BLOB
                THEN list_transform(regexp_extract_all(hex(content[1:44]), '..'),
                                    lambda byte: ('0x' || byte)::BIGINT) END AS h
    FROM audio_files
), declared AS (
    SELECT url, size, h[23] + (h[24] << 8) AS channels, h[35] + (h[36] << 8) AS sample_bits,
           h[25] + (h[26] << 8) + (h[27] << 16) + (h[28] << 24) AS sample_rate,
           h[41] + (h[42] << 8) + (h[43] << 16) + (h[44] << 24) AS data_bytes,
           channels = 1 AND sample_rate = 16000 AND sample_bits = 16 AS fits,
           list_transform(regexp_extract_all(body, '....'), lambda word:
               abs((('0x' || word[3:4] || word[1:2])::BIGINT + 32768) % 65536 - 32768)) AS levels
    FROM files
)
SELECT url,
       CASE WHEN size = 0 THEN 'NO_CONTENT'
            WHEN channels IS NULL THEN 'NOT_WAV'
            WHEN NOT fits THEN 'WRONG_FORMAT'
            WHEN data_bytes > size - 44 THEN 'TRUNCATED'
            WHEN coalesce(list_max(levels), 0) = 0 THEN 'SILENT'
            ELSE 'OK' END AS verdict,
       channels::INT AS channels, sample_rate, sample_bits::INT AS sample_bits,
       if(fits, len(levels) / 16, NULL) AS duration_ms,
       if(fits, coalesce(list_max(levels), 0), NULL)::INT AS peak,
       if(fits, coalesce(sqrt(list_avg(list_transform(levels, lambda v: v * v))), 0), NULL) AS rms
FROM declared
