-- uses: manifest_clips
WITH clips AS (
    SELECT *, count(DISTINCT url) OVER (PARTITION BY file_name) AS url_cnt
    FROM manifest_clips WHERE url IS NOT NULL
)
SELECT * FROM (
    SELECT job_master_id, job_sub_id, pos, unnest([
        if(regexp_matches(url, '^[hH][tT][tT][pP][sS]://'), NULL, 'SCHEME'),
        if(file_name IS NULL OR file_name = '' OR contains(file_name, '/')
           OR contains(file_name, '\') OR contains(file_name, '..'), 'FILE_NAME', NULL),
        if(file_name != '' AND url_cnt > 1, 'COLLISION', NULL)]) AS problem, url, file_name
    FROM clips)
WHERE problem IS NOT NULL
