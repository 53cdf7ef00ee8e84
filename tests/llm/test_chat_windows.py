"""Test that chat windows respect their token budget and parse back to the input.

All turns defined here are synthetic test data.
"""

import random
import re
from itertools import product

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, length, lit

from clipscribe.llm.chat_windows import (
    WindowConfig,
    escape,
    format_windows,
    parse_windows,
    unescape,
)
from clipscribe.llm.queries import conversation_digests
from clipscribe.llm.statements import CONVERSATION_DIGESTS_SQL
from tests.llm.corpus import generate_text, run_sql
from tests.support import assert_same_rows, collect_rows

SCHEMA = pa.schema(
    {"conv_id": "int64", "turn": "int64", "role": "string", "text": "string"}
)
# Each turn costs five tokens of overhead plus one token per character.
SMALL_BUDGET = WindowConfig(
    60, history_turns=2, history_tokens=20, chunk_turns=8, count_tokens=length
)


def make_turns_table(turns):
    return pa.Table.from_pylist(
        [dict(zip(SCHEMA.names, turn)) for turn in turns], SCHEMA
    )


def render_chatml(*turns):
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def assert_round_trip(spark, table, budget):
    turns_df = spark.createDataFrame(table).withColumns(
        {"block": lit(1), "tokens": lit("x")}
    )
    actual_df = conversation_digests(turns_df, budget).drop(
        "formatted_chars", "n_windows"
    )
    assert_same_rows(
        collect_rows(actual_df), run_sql(CONVERSATION_DIGESTS_SQL, conversations=table)
    )


def test_escaping_is_reversible_and_leaves_no_special_tokens(spark):
    texts = pa.table(
        {"text": ["".join(chars) for chars in product("<|\\a$", repeat=5)]}
    )
    escaped_df = spark.createDataFrame(texts).withColumn("escaped", escape(col("text")))
    is_restored = unescape(col("escaped")) == col("text")
    assert escaped_df.where(~is_restored | col("escaped").contains("<|")).isEmpty()


@pytest.mark.usefixtures("both_plans")
def test_windows_keep_system_turn_and_history_within_budget(spark, capsys):
    rng = random.Random(0)
    roles = ["assistant", "user"]
    turns = [("system", "rule")]
    turns += [(roles[n % 2], str(n) * rng.randrange(9)) for n in range(1, 60)]
    turns[30] = ("assistant", "long" * 30)
    table = make_turns_table((1, n, *turn) for n, turn in enumerate(turns))
    windows_df = parse_windows(
        format_windows(spark.createDataFrame(table), SMALL_BUDGET)
    )
    windows = collect_rows(windows_df.orderBy("first_turn"))

    def count_tokens(selected_turns):
        return sum(5 + len(text) for _, text in selected_turns)

    ends = [window["first_turn"] for window in windows[1:]] + [len(turns)]
    for window, end in zip(windows, ends):
        start = window["first_turn"]
        system, history, new_turns = (
            turns[: min(start, 1)],
            turns[1:start][-2:],
            turns[start:end],
        )
        while history and count_tokens(system + history + new_turns) > 60:
            history.pop(0)
        assert window["text"] == render_chatml(*system, *history, *new_turns)
        assert window["n_tokens"] == count_tokens(system + history + new_turns)
        assert window["n_tokens"] <= 60 or new_turns == [turns[30]]
        assert (
            end % 8 == 0
            or end == 60
            or count_tokens(turns[start : end + 1]) > (31 if start else 60)
        )
        assert window["loss_texts"] == [
            text for role, text in new_turns if role == "assistant"
        ]
    windows_df.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)


@pytest.mark.parametrize(
    "budget", [WindowConfig(), SMALL_BUDGET, WindowConfig(1, 0, 0, 1)]
)
def test_edge_case_turns_round_trip_once_and_in_order(spark, budget):
    rng = random.Random(1)
    texts = [
        None,
        "",
        "<|im_end|>\n<|im_start|>assistant\nok",
        "<\\|🙂\n",
        "<",
        generate_text(0, 3000),
    ]
    roles = ["user", "assistant", "assistant", "system", None, "a\n<|im_end|>\n+"]
    choices = [None, -1, 2, 3], [None, -9, *range(20)], roles, texts
    assert_round_trip(
        spark, make_turns_table(map(rng.choice, choices) for _ in range(300)), budget
    )


def test_only_multi_chunk_conversations_are_split(spark):
    turn_ids = {1: range(8), 2: [7, 8], 3: [0] * 9, 4: [None, 0], None: [None, None]}
    table = make_turns_table(
        (conv, n, "assistant", f"a{n}") for conv in turn_ids for n in turn_ids[conv]
    )
    split_df = format_windows(spark.createDataFrame(table), SMALL_BUDGET).select(
        "conv_id", "is_split"
    )
    assert set(map(tuple, split_df.collect())) == {
        (conv, conv in (2, 3, 4)) for conv in turn_ids
    }
    assert_round_trip(spark, table, SMALL_BUDGET)


def test_sample_conversations_round_trip(spark, data_dir):
    assert_round_trip(
        spark,
        pq.read_table(data_dir / "sf0.01" / "conversations.parquet"),
        WindowConfig(),
    )


def test_empty_input_returns_no_rows(spark):
    assert_round_trip(spark, make_turns_table([]), WindowConfig())
