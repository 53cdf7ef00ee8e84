-- Every job with its number of history rows, and whether the id after that number is in use.
SELECT s.* EXCLUDE (id), s.id AS job_sub_id, coalesce(len(h.ids), 0) AS history_cnt,
       coalesce(list_contains(h.ids, len(h.ids) + 1), false) AS id_taken
FROM job_subs s
LEFT JOIN (SELECT job_master_id, job_sub_id, list(id) AS ids FROM job_sub_histories GROUP BY ALL) h
       ON h.job_master_id = s.job_master_id AND h.job_sub_id = s.id
