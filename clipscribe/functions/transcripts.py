"""Parse and serialize transcripts, which are stored as ``[{"index":0,"sttText":"..."}]``."""

# Characters that are escaped in stored transcripts so the JSON can be embedded in HTML.
HTML_UNSAFE = "<>&='\N{LINE SEPARATOR}\N{PARAGRAPH SEPARATOR}"

_SCHEMA = "entries ARRAY<STRUCT<index: INT, sttText: STRING>>, unfit_text STRING"


def parse_transcript(text: str) -> str:
    """Parse a transcript into ``array<struct<clip_index, stt_text>>``, or null if invalid.

    Like ``parse_manifest``, this is a generator that emits exactly one row. The JSON is wrapped in
    an object because Spark would otherwise coerce a top-level object to a single-element array.
    """
    wrapped = f"""concat('{{"entries":', {text}, '}}')"""
    parsed = f"from_json({wrapped}, '{_SCHEMA}', map('columnNameOfCorruptRecord', 'unfit_text'))"
    return f"""explode(transform(array({parsed}), json -> IF(
        json.unfit_text IS NULL,
        transform(json.entries, entry -> named_struct(
            'clip_index', coalesce(entry.index, 0), 'stt_text', coalesce(entry.sttText, ''))),
        NULL)))"""


def collect_transcript(position: str, clip_index: str, text: str) -> str:
    """Aggregate a job's clips into transcript JSON, ordered by position.

    Rows with a null position are skipped. Group size is bounded because all rows in a group come
    from a single manifest value.
    """
    entry = f"named_struct('index', {clip_index}, 'sttText', {text})"
    sortable = f"IF({position} IS NULL, NULL, named_struct('at', {position}, 'entry', {entry}))"
    json = f"to_json(sort_array(collect_list({sortable})).entry)"
    for character in HTML_UNSAFE:
        escape = f"\\u{ord(character):04x}"
        json = f"replace({json}, '{escape}', r'{escape}')"
    return json


def extract_response_text(results: str) -> str:
    """Concatenate the first alternative of each recognizer result; null if any result lacks one."""
    parts = f"transform({results}, result -> get(result.alternatives, 0).transcript)"
    return f"""CASE
        WHEN {results} IS NULL THEN ''
        WHEN forall({parts}, part -> part IS NOT NULL) THEN array_join({parts}, '')
        END"""
