-- uses: operation_results, operation_responses
SELECT operation_id, (n - 1)::INT AS result_pos, url, language_code,
       r.alternatives[1].transcript AS best_text, r.alternatives[1].confidence AS confidence,
       r.alternatives[2].transcript AS second_text,
       r.alternatives[2].confidence AS second_confidence
FROM (SELECT operation_id, url, language_code, unnest(results) AS r,
             generate_subscripts(results, 1) AS n
      FROM operation_results JOIN operation_responses USING (operation_id)
      WHERE status = 'COMPLETE')
WHERE r.alternatives[1].confidence < 0.6
