"""Tests for recognizer calls in Spark tasks: errors, limits, polling, caching and audio sources."""

import hashlib

import pyarrow.parquet as pq
import pytest

from clipscribe.operators.recognition import (
    Concurrency,
    with_language_code,
    recognize,
    recognize_by_polling,
)
from clipscribe.plans.cycle import run_cycle, transcribe_jobs
from clipscribe.plans.recognition import (
    failure_causes,
    recognize_clips,
    recognize_distinct_audio,
    recognize_long_running,
    save_pending_audio,
    transcribe_folder,
)
from clipscribe.plans.resumption import resume_recognition
from clipscribe.sources import waves
from clipscribe.sources.files import Folder
from clipscribe.sources.download import Downloader
from tests.recognizers import LoggedCalls, Scripted
from tests.small_workflow import make_small_workflow
from tests.support import TEST_SETTINGS, manifest, collect_rows, make_wav, write_tables


def make_result(*alternatives):
    return {"alternatives": [{"transcript": text} for text in alternatives]}


SCRIPTED_RESULTS = {
    b"two results": [make_result("a ", "wrong"), make_result("b", "wrong")],
    b"silence": [],
    b"no alternative": [make_result("a"), make_result()],
    b"no transcript": [make_result(None)],
    b"half a character": [make_result(chr(0xD800))],
}
EXPECTED_TEXTS = {b"two results": "a b", b"silence": ""}


def make_audio_df(spark, contents):
    df = spark.createDataFrame(
        [(c, c) for c in contents], "name binary, content binary"
    )
    return with_language_code(df, "ko-KR")


@pytest.mark.parametrize("operator", [recognize, recognize_by_polling])
def test_concatenates_first_alternatives_and_isolates_errors_per_row(spark, operator):
    contents = [*SCRIPTED_RESULTS, b"unknown", b"refused", None]
    rows = collect_rows(
        operator(make_audio_df(spark, contents).coalesce(1), Scripted(SCRIPTED_RESULTS))
    )
    assert {row["name"]: row["stt_text"] for row in rows} == dict.fromkeys(
        contents
    ) | EXPECTED_TEXTS
    for row in rows:
        assert (row["error_code"] == "RECOGNIZER") == (row["stt_text"] is None)


@pytest.mark.parametrize("operations_per_task", [1, 256])
def test_only_timed_out_operation_fails(spark, operations_per_task):
    recognizer = Scripted(
        SCRIPTED_RESULTS, polls={b"stuck": 10**9, b"two results": 4, b"silence": 1}
    )
    result_df = recognize_by_polling(
        make_audio_df(spark, [b"stuck", *EXPECTED_TEXTS]).coalesce(1),
        recognizer,
        Concurrency(per_task=operations_per_task),
        deadline_seconds=1,
        poll_seconds=0.01,
    )
    timed_out, *completed = collect_rows(result_df)
    assert timed_out["error_detail"].startswith("TimeoutError")
    assert {row["name"]: row["stt_text"] for row in completed} == EXPECTED_TEXTS


@pytest.mark.parametrize(
    "limits", [Concurrency(2), Concurrency(5, 3), Concurrency(4, 100)]
)
def test_concurrent_calls_stay_within_the_limit(spark, tmp_path, limits):
    calls = LoggedCalls(tmp_path / "calls", seconds=0.1)
    texts = {make_wav(str(n)): f"ko-KR:{n}" for n in range(24)}
    rows = collect_rows(
        recognize(make_audio_df(spark, texts).repartition(8), calls, limits)
    )
    assert {
        row["name"]: row["stt_text"] for row in rows
    } == texts and calls.count() == 24
    assert min(limits.per_task, 2) <= calls.most_at_once() <= limits.total


def write_multi_clip_workflow(folder, num_clips):
    files = [{"url": f"clip{n}", "content": make_wav(str(n))} for n in range(num_clips)]
    manifest_text = manifest(*(file["url"] for file in files))
    return write_tables(folder, **make_small_workflow(manifest_text, audio_files=files))


def test_interrupted_run_does_not_reprocess_saved_waves(spark, tmp_path, monkeypatch):
    source = write_multi_clip_workflow(tmp_path / "in put", 60)
    calls = LoggedCalls(tmp_path / "calls")
    settings = TEST_SETTINGS.but(recognizer=calls, wave_clips=20)
    write_once = waves.write_once

    def fail_on_third_wave(folder, name, rows):
        if name == "wave-2":
            raise InterruptedError
        return write_once(folder, name, rows)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(waves, "write_once", fail_on_third_wave)
        transcribe_jobs(spark, source, str(tmp_path / "out"), settings)
    assert calls.count() == 40
    outcome = transcribe_jobs(spark, source, str(tmp_path / "out"), settings).first()
    assert outcome.value.count("en-US:") == calls.count() == 60


@pytest.mark.usefixtures("both_plans")
def test_waves_are_contiguous_and_within_size_limit(spark, tmp_path):
    def summarize_wave(wave_df):
        return wave_df.selectExpr(
            "min(id) AS low", "max(id) AS high", "count(*) AS size"
        )

    df = spark.range(100).repartition(5)
    result_df = waves.process_in_waves(
        Folder(spark, str(tmp_path)), df, ["id"], 45, summarize_wave
    ).read(spark)
    assert sorted(map(tuple, result_df.collect())) == [
        (0, 44, 45),
        (45, 89, 45),
        (90, 99, 10),
    ]


def test_wave_callback_receives_row_count_and_file_size_is_bounded(spark, tmp_path):
    def get_counts(wave_df, reported_count):
        return wave_df.selectExpr("count(*) AS size", f"{reported_count} AS told")

    folder = Folder(spark, str(tmp_path))
    df = spark.range(100)
    result_df = waves.process_in_waves_with_counts(
        folder, df, ["id"], 30, get_counts
    ).read(spark)
    assert sorted(map(tuple, result_df.collect())) == [
        (10, 10),
        (30, 30),
        (30, 30),
        (30, 30),
    ]
    files = tmp_path.glob("ordered-*/*.parquet")
    assert max(pq.read_metadata(file).num_rows for file in files) <= 30


@pytest.mark.parametrize("by_content", [False, True])
def test_resumed_cycle_flags_reused_clips(spark, tmp_path, monkeypatch, by_content):
    source = write_tables(
        tmp_path / "in", **make_small_workflow(manifest("a", "b", "missing", "a"))
    )
    target = str(tmp_path / "out")
    calls = LoggedCalls(tmp_path / "calls")
    settings = TEST_SETTINGS.but(recognizer=calls, wave_clips=1)
    write_once = waves.write_once
    if by_content:
        settings = settings.but(known_texts=str(tmp_path / "known"))
        recognize_distinct_audio(
            spark, write_tables(tmp_path / "none"), settings.known_texts
        )

    def fail_on_second_wave(folder, name, rows):
        if name == "wave-1":
            raise InterruptedError
        return write_once(folder, name, rows)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(waves, "write_once", fail_on_second_wave)
        run_cycle(spark, source, target, settings)
    clips_df = resume_recognition(
        spark, source, target, settings.but(wave_clips=9)
    ).orderBy("pos")
    assert [
        (c.reused, c.error_code, c.job_state, c.history_cnt) for c in clips_df.collect()
    ] == [
        (True, None, "FAIL", 2),
        (False, None, "FAIL", 2),
        (False, "NOT_FOUND", "FAIL", 2),
        (True, None, "FAIL", 2),
    ]
    assert calls.count() == 2


def test_concurrency_limit_does_not_force_single_task(spark, tmp_path):
    settings = TEST_SETTINGS.but(max_concurrent_calls=200)
    df = recognize_long_running(
        spark, write_multi_clip_workflow(tmp_path, 100), settings=settings
    )
    tasks, calls_per_task = Concurrency(200, 256).shared_out(spark)
    assert (
        df.count() == 100
        and 1 < len(df.inputFiles()) <= tasks
        and tasks * calls_per_task <= 200
    )


def test_failure_causes_on_cycle_output_does_not_call_recognizer(spark, tmp_path):
    source = write_tables(
        tmp_path / "in", **make_small_workflow(manifest("a", "missing"))
    )
    run_cycle(spark, source, str(tmp_path / "out"))
    calls = LoggedCalls(tmp_path / "calls")
    causes = failure_causes(
        spark, str(tmp_path / "out"), None, TEST_SETTINGS.but(recognizer=calls)
    )
    assert (causes.first().discarded_clip_cnt, calls.count()) == (1, 0)


def test_duplicate_audio_is_recognized_once(spark, tmp_path):
    files = [{"url": u, "content": make_wav("same")} for u in "ab"] + [
        {"url": "c", "content": b""}
    ]
    tables = make_small_workflow(manifest("a", "a", "b", "c"), audio_files=files)
    source = write_tables(tmp_path / "in", **tables)
    cache_dir = str(tmp_path / "known")

    by_url, by_content, with_cache = (LoggedCalls(tmp_path / name) for name in "123")
    clips = collect_rows(
        recognize_clips(spark, source, None, TEST_SETTINGS.but(recognizer=by_url))
    )
    collect_rows(
        recognize_distinct_audio(
            spark, source, cache_dir, TEST_SETTINGS.but(recognizer=by_content)
        )
    )
    cache_settings = TEST_SETTINGS.but(recognizer=with_cache, known_texts=cache_dir)
    assert collect_rows(recognize_clips(spark, source, None, cache_settings)) == clips
    assert (by_url.count(), by_content.count(), with_cache.count()) == (3, 2, 1)


def test_cycle_downloads_allowed_urls_only(spark, tmp_path):
    (tmp_path / "a.wav").write_bytes(make_wav("far"))
    tables = make_small_workflow(
        manifest((tmp_path / "a.wav").as_uri()), audio_files=[]
    )
    source = write_tables(tmp_path / "in", **tables)
    file_url_settings = TEST_SETTINGS.but(download=Downloader(schemes=("file",)))
    assert (
        "en-US:far"
        in transcribe_jobs(spark, source, settings=file_url_settings).first().value
    )
    rejected_df = recognize_clips(
        spark, source, None, TEST_SETTINGS.but(download=Downloader())
    )
    assert rejected_df.first().error_code == "NOT_ALLOWED"


@pytest.mark.parametrize("name", ["audio", "spaced out é"])
def test_folder_round_trip_keeps_empty_files_and_prevents_path_traversal(
    spark, tmp_path, name
):
    files = {
        "../../up.wav": make_wav("a"),
        "/root.wav": make_wav("a"),
        "empty": b"",
        "x" * 999: b"junk",
    }
    folder = tmp_path / name
    audio_rows = [{"url": url, "content": content} for url, content in files.items()]
    source = write_tables(
        tmp_path / "in", **make_small_workflow(manifest(*files), audio_files=audio_rows)
    )
    first_run, rerun = (
        collect_rows(save_pending_audio(spark, source, str(folder))) for _ in range(2)
    )
    assert first_run == rerun and set(tmp_path.iterdir()) == {folder, tmp_path / "in"}
    rows = collect_rows(transcribe_folder(spark, str(folder)))
    digests = {
        url: hashlib.sha256(content).hexdigest() for url, content in files.items()
    }
    assert {row["url"]: row["audio_sha256"] for row in rows} == digests
    assert sorted(row["failed"] for row in rows) == [False, False, True, True]


def test_transcribe_folder_handles_arbitrary_directory_layout(spark, tmp_path):
    files = {
        "take 1.wav": make_wav("a"),
        "day/2/_take.wav": make_wav("b"),
        "day/nothing.wav": b"",
    }
    for name, content in files.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(content)
    rows = collect_rows(transcribe_folder(spark, str(tmp_path), language_code="fr-FR"))
    texts = {row["url"]: row["stt_text"] for row in rows}
    assert texts == dict(zip(files, ["fr-FR:a", "fr-FR:b", None]))
