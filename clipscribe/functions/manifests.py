"""SQL expressions for parsing recording manifests."""

from collections.abc import Iterable

# Maps each clip column to its source field in the ``audioFile`` object.
CLIP_FIELDS = {
    "url": "filePath",
    "file_name": "storageFileName",
    "origin_name": "originFileName",
    "file_size": "fileSize",
}

# Parse leniently because manifests are sometimes edited by hand.
_JSON_OPTIONS = """map(
    'allowComments', 'true',
    'allowUnquotedFieldNames', 'true',
    'columnNameOfCorruptRecord', 'unfit_text')"""


def parse_manifest(text: str, clip_columns: Iterable[str] = ("url",)) -> str:
    """Parse a manifest into ``struct<record_time, recording_url, clips>``, or null if malformed.

    ``clips`` is null if the clip list is missing. Otherwise it has one struct per entry, including
    null entries, with ``clip_index`` (a quoted or unquoted integer in the JSON, defaulting to 0)
    and the selected ``CLIP_FIELDS``.

    The expression is a generator that emits exactly one row. Spark does not push filters through
    a generator, so the JSON is parsed once no matter how often the result is referenced.
    """
    fields = {column: CLIP_FIELDS[column] for column in clip_columns}
    audio_schema = ", ".join(f"{field}: STRING" for field in fields.values())
    schema = (
        "recordTime STRING, audioFile STRUCT<filePath: STRING>, unfit_text STRING, "
        f"audioResultBySegment ARRAY<STRUCT<index: STRING, audioFile: STRUCT<{audio_schema}>>>"
    )
    clip = ", ".join(
        f"'{column}', entry.audioFile.{field}" for column, field in fields.items()
    )
    return f"""explode(transform(array(from_json({text}, '{schema}', {_JSON_OPTIONS})), json -> CASE
        WHEN json IS NULL OR json.unfit_text IS NOT NULL THEN NULL
        WHEN exists(json.audioResultBySegment.index,
                    i -> i IS NOT NULL AND try_cast(i AS INT) IS NULL) THEN NULL
        ELSE named_struct(
            'record_time', json.recordTime,
            'recording_url', json.audioFile.filePath,
            'clips', transform(json.audioResultBySegment, entry -> named_struct(
                'clip_index', coalesce(try_cast(entry.index AS INT), 0), {clip})))
        END))"""
