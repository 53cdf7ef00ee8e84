"""Python workers release the memory used by an operator once its task finishes."""

import os
import re
import sys
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from clipscribe.llm.frames import get_tokenizer_path, with_kernel_columns
from clipscribe.llm.suffix_dedup import remove_duplicate_substrings
from clipscribe.llm.token_pieces import tokenize_into_pieces
from tests.llm.corpus import make_docs_df, generate_text
from tests.support import collect_rows, session_settings

pytestmark = pytest.mark.skipif(
    sys.platform != "linux", reason="memory is read from /proc"
)


@pytest.fixture
def worker_mb(spark, monkeypatch, request):
    """Return a function that reads a fresh worker's anonymous RSS in MB.

    The same worker is reused by every job that runs one task at a time.
    """
    # Spark keeps a separate worker pool per environment, so a unique value forces a new worker.
    monkeypatch.setitem(
        spark.sparkContext.environment, "WORKER_POOL", request.node.name
    )
    docs_df = make_docs_df(spark, [(1, "")]).coalesce(1)
    pid_df = with_kernel_columns(
        docs_df, "pid long", lambda: lambda _: {"pid": pa.array([os.getpid()])}
    )
    status_path = Path(f"/proc/{collect_rows(pid_df)[0]['pid']}/status")
    return (
        lambda: int(re.search(r"RssAnon:\s+(\d+)", status_path.read_text())[1]) / 1024
    )


def test_worker_releases_kernel_memory(spark, worker_mb):
    def make_kernel():
        buffers = [(np.ones(1 << 13), pa.repeat(1.0, 1 << 13)) for _ in range(1600)]
        return lambda texts: {"blocks": pa.repeat(len(buffers), len(texts))}

    docs_df = make_docs_df(spark, [(1, "text")]).coalesce(1)
    baseline_mb = worker_mb()
    assert (
        collect_rows(with_kernel_columns(docs_df, "blocks long", make_kernel))[0][
            "blocks"
        ]
        == 1600
    )
    assert worker_mb() - baseline_mb < 30


def test_worker_releases_suffix_sort_memory(spark, worker_mb):
    docs_df = make_docs_df(
        spark, [(n, f"{n} {generate_text(n // 2, 1300)}") for n in range(300)]
    )
    baseline_mb = worker_mb()
    with session_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        assert (
            sum(
                bool(row["removed"])
                for row in collect_rows(remove_duplicate_substrings(docs_df))
            )
            == 150
        )
    assert worker_mb() - baseline_mb < 25


def test_worker_does_not_leak_memory_across_tokenization_jobs(spark, worker_mb):
    docs_df = make_docs_df(spark, [(1, generate_text("words", 40_000))]).coalesce(1)
    usage_mb = []
    for _ in range(8):
        assert collect_rows(
            tokenize_into_pieces(
                docs_df, get_tokenizer_path("byte_bpe_50k.json"), 2, 1024
            )
        )
        # The worker releases a job's tokenizer when it receives a task from another job.
        collect_rows(
            with_kernel_columns(
                docs_df, "one long", lambda: lambda _: {"one": pa.array([1])}
            )
        )
        usage_mb.append(worker_mb())
    assert usage_mb[-1] - usage_mb[1] < 8
