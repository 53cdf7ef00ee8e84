"""Reference DuckDB SQL for the query results, or the parts expressible in plain SQL."""

_ASCII_LOWER_SQL = (
    "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

COMMON_LINES_SQL = rf"""
WITH lines AS (
    SELECT doc_id, row_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS number
    FROM (
        SELECT doc_id, row_number() OVER () AS row_id,
            string_split(coalesce(text, ''), chr(10)) AS parts
        FROM documents
    )
), keyed AS (
    SELECT *, regexp_replace(
        {_ASCII_LOWER_SQL.format("line")}, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'
    ) AS key
    FROM lines
), common AS (
    SELECT key, max(doc_id) AS keeper FROM keyed
    WHERE length(key) >= 20 GROUP BY key HAVING count(DISTINCT doc_id) >= 3
), judged AS (
    SELECT *, keeper IS NOT NULL AND doc_id IS DISTINCT FROM keeper AS dropped
    FROM keyed LEFT JOIN common USING (key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (NOT dropped), ''))
        AS kept_sha256
FROM judged GROUP BY doc_id, row_id
"""

RULE_COUNTS_SQL = r"""
WITH split AS (
    SELECT doc_id, row_number() OVER () AS row_id, text,
        regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words,
        [l FOR l IN string_split(text, chr(10)) IF regexp_matches(l, '[^\x20\x09-\x0D]')] AS lines
    FROM (SELECT doc_id, coalesce(text, '') AS text FROM documents)
), placed AS (
    SELECT row_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), runs AS (
    SELECT row_id, place, list(word) OVER (
        PARTITION BY row_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING
    ) AS run
    FROM placed
), repeated AS (
    SELECT row_id, place FROM runs WHERE len(run) = 8
    QUALIFY count(*) OVER (PARTITION BY row_id, run) > 1
), covered AS (
    SELECT row_id, count(DISTINCT word) AS n_covered
    FROM (SELECT row_id, unnest(range(place, place + 8)) AS word FROM repeated) GROUP BY row_id
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n_covered, 0) AS n_repeat_words,
    n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM split LEFT JOIN covered USING (row_id)
"""

CONVERSATION_DIGESTS_SQL = """
SELECT conv_id, n_turns, sha256(turns) AS turns_sha256,
    length(loss) AS loss_chars, sha256(loss) AS loss_sha256
FROM (
    SELECT conv_id, count(*) AS n_turns,
        string_agg(role || chr(10) || text || chr(10), '' ORDER BY turn, role, text) AS turns,
        string_agg(IF(role = 'assistant', text, ''), '' ORDER BY turn, role, text) AS loss
    FROM (
        SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text
        FROM conversations
    )
    GROUP BY conv_id
)
"""
