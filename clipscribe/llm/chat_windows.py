"""Format conversations as training windows within a token budget, using only Spark SQL.

A turn is rendered as ``<|im_start|>ROLE``, a newline, its text, ``<|im_end|>`` and a newline.
Roles are URL-encoded. Text is escaped by adding a backslash between any ``<`` and ``|`` separated
by zero or more backslashes, which prevents special token injection and is reversible.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    element_at,
    first,
    flatten,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    regexp_count,
    regexp_replace,
    row_number,
    sort_array,
    split,
    struct,
    substr,
    transform,
    url_decode,
    url_encode,
    when,
)

from clipscribe.llm.frames import index_range, let, total, sanitized_text
from clipscribe.operators.joins import lookup_join
from clipscribe.sources.scratch import pin

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

# Per-turn template overhead: two special tokens, the role and two newlines.
_TEMPLATE_TOKENS = 5


def rough_token_count(text: Column) -> Column:
    """Estimate tokens: each is up to four letters, three digits or one other non-space character."""
    return regexp_count(text, lit(r"\p{L}{1,4}|\p{N}{1,3}|[^ ]"))


@dataclass(frozen=True)
class WindowConfig:
    """Configuration for splitting conversations into windows.

    Attributes:
        tokens: Maximum tokens per window. A turn that exceeds this together with the system turn
            gets its own oversized window; turns are never truncated or dropped.
        history_turns: Maximum number of previous turns that a window repeats as context.
        history_tokens: Tokens reserved for those turns in every window after the first.
        chunk_turns: Maximum number of a conversation's turns collected at once in a task. A new
            window always starts when the turn number reaches a multiple of this value.
        count_tokens: Builds the expression that counts the tokens in escaped text.
    """

    tokens: int = 1024
    history_turns: int = 2
    history_tokens: int = 256
    chunk_turns: int = 1024
    count_tokens: Callable[[Column], Column] = rough_token_count


def escape(text: Column) -> Column:
    return regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def format_windows(
    turns: DataFrame, config: WindowConfig = WindowConfig()
) -> DataFrame:
    """Split rows of ``conv_id``, ``turn``, ``role`` and ``text`` into formatted windows.

    Every turn is new in exactly one window. Later windows start by repeating the conversation's
    opening system turn, if any, and the most recent turns that fit. Returns ``conv_id``,
    ``first_turn`` (zero-based position of the first new turn), ``n_repeated``, ``n_tokens``,
    ``text`` and ``loss_spans``: the ``start`` and ``length``, in code points, of each new assistant
    text. Repeated turns are masked, so each contributes to the loss only once. All windows for a
    ``block`` of turn numbers are built in one task, and ``is_split`` indicates whether the
    conversation spans multiple chunks.

    A null role or text is treated as empty. Turns with duplicate numbers are all kept, ordered by
    role and text, and null turn numbers sort last. Rows with a null ``conv_id`` form a single
    conversation.
    """
    turns = turns.select(
        "conv_id",
        "turn",
        floor(col("turn") / config.chunk_turns).alias("block"),
        coalesce("role", lit("")).alias("role"),
        sanitized_text().alias("text"),
    )
    context = pin(
        _build_chunk_context(
            _build_chunks(_filter_multi_chunk_conversations(turns, config), config),
            config,
        )
    )
    chunks = _with_context(_build_chunks(turns, config), context)
    chunk_cols = ["conv_id", "block", "is_split"]
    spans = chunks.select("*", inline(let(_window_starts(config), _cuts_to_spans)))

    start = col("first")
    size = col("end") - col("first")
    first_turn = col("turns_before") + start
    n_recent = least(start, lit(config.history_turns))
    windows = spans.select(
        *chunk_cols,
        first_turn.alias("first_turn"),
        F.slice("system", 1, (first_turn > 0).cast("int")).alias("system"),
        concat("history", F.slice("turns", start - n_recent + 1, n_recent)).alias(
            "history"
        ),
        F.slice("turns", start + 1, size).alias("new"),
    )
    budget = config.tokens - total(col("system.tokens")) - total(col("new.tokens"))
    max_history = least(col("first_turn") - F.size("system"), lit(config.history_turns))
    history = _last_turns_within_budget(
        _last(col("history"), max_history.cast("int")), budget
    )
    return windows.select(
        *chunk_cols, "first_turn", concat("system", history).alias("repeated"), "new"
    ).select(
        *chunk_cols,
        "first_turn",
        F.size("repeated").alias("n_repeated"),
        total(concat("repeated", "new")["tokens"]).alias("n_tokens"),
        concat_ws("", transform(concat("repeated", "new"), _render_turn)).alias("text"),
        _loss_spans(col("repeated"), col("new")).alias("loss_spans"),
    )


def parse_windows(windows: DataFrame) -> DataFrame:
    """Add each window's ``new_turns`` and ``loss_texts``, parsed from its text and unescaped."""

    def parse(rendered: Column) -> Column:
        parts = split(substr(rendered, lit(len(TURN_START) + 1)), "\n", 2)
        return struct(
            url_decode(parts[0]).alias("role"), unescape(parts[1]).alias("text")
        )

    def parse_new_turns(turns: Column) -> Column:
        n_repeated = col("n_repeated")
        return transform(
            F.slice(turns, n_repeated + 1, F.size(turns) - n_repeated - 1), parse
        )

    def extract_loss_text(span: Column) -> Column:
        return unescape(substr("text", span["start"] + 1, span["length"]))

    return windows.withColumns(
        {
            "new_turns": let(split("text", re.escape(TURN_END)), parse_new_turns),
            "loss_texts": transform("loss_spans", extract_loss_text),
        }
    )


def _filter_multi_chunk_conversations(
    turns: DataFrame, config: WindowConfig
) -> DataFrame:
    """Return the turns of multi-chunk conversations, identified without reading the text column."""
    block_counts = turns.groupBy("conv_id", "block").count()
    join_key = struct("conv_id")
    is_split = (count("*") > 1) | (F.sum("count") > config.chunk_turns)
    conv_ids = pin(
        block_counts.groupBy("conv_id")
        .agg(is_split.alias("is_split"))
        .filter("is_split")
    )
    turns, conv_ids = (
        df.withColumn("conversation", join_key) for df in (turns, conv_ids)
    )
    return lookup_join(turns, conv_ids, ["conversation"], "left_semi").drop(
        "conversation"
    )


def _build_chunks(turns: DataFrame, config: WindowConfig) -> DataFrame:
    """Collect a conversation's consecutive ``turns`` into arrays, with cumulative token counts."""
    df = turns.withColumn(
        "tokens", config.count_tokens(escape(col("text"))) + _TEMPLATE_TOKENS
    )
    block_window = Window.partitionBy("conv_id", "block").orderBy(
        "turn", "role", "text"
    )
    running_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    df = df.select(
        "*",
        floor((row_number().over(block_window) - 1) / config.chunk_turns).alias("part"),
        F.sum("tokens").over(running_window).alias("through"),
    )
    escaped_cols = url_encode("role").alias("role"), escape(col("text")).alias("text")
    return df.groupBy("conv_id", "block", "part").agg(
        sort_array(collect_list(struct("through", "tokens", *escaped_cols))).alias(
            "turns"
        )
    )


def _build_chunk_context(chunks: DataFrame, config: WindowConfig) -> DataFrame:
    """Compute each chunk's ``system`` turn, preceding turn count and recent ``history`` turns.

    Only these few turns per chunk are shuffled to the conversation's partition.
    """
    conv_window = Window.partitionBy("conv_id").orderBy(asc_nulls_last("block"), "part")
    preceding_window = conv_window.rowsBetween(Window.unboundedPreceding, -1)
    history_window = conv_window.rowsBetween(-max(config.history_turns, 1), -1)
    tails = collect_list(_last(col("turns"), lit(config.history_turns)))
    return chunks.select(
        _chunk_key(),
        lit(True).alias("is_split"),
        F.sum(F.size("turns")).over(preceding_window).alias("turns_before"),
        first(_system_turn()).over(conv_window).alias("system"),
        flatten(tails.over(history_window)).alias("history"),
    )


def _with_context(chunks: DataFrame, context: DataFrame) -> DataFrame:
    """Left join chunks to their context. An unmatched chunk is a complete conversation."""
    chunks = chunks.select("*", _chunk_key()).join(context, "chunk", "left")
    return chunks.select(
        "conv_id",
        "block",
        "turns",
        col("is_split").isNotNull().alias("is_split"),
        coalesce("turns_before", lit(0)).alias("turns_before"),
        coalesce("system", _system_turn()).alias("system"),
        coalesce("history", array()).alias("history"),
    )


def _chunk_key() -> Column:
    """Build the chunk join key as a struct, so its fields are compared null-safely."""
    return struct("conv_id", "block", "part").alias("chunk")


def _system_turn() -> Column:
    return F.filter(F.slice("turns", 1, 1), lambda turn: turn["role"] == "system")


def _window_starts(config: WindowConfig) -> Column:
    """Return each window's start index in its chunk, packing turns greedily up to the budget."""
    turns = col("turns")
    reserved = total(col("system.tokens")) + config.history_tokens

    def update_cuts(cuts: Column, i: Column) -> Column:
        start = element_at(cuts, -1)
        n_tokens = (
            turns[i]["through"] - turns[start]["through"] + turns[start]["tokens"]
        )
        budget = config.tokens - when(
            col("turns_before") + start > 0, reserved
        ).otherwise(0)
        return when((i > start) & (n_tokens > budget), array_append(cuts, i)).otherwise(
            cuts
        )

    return aggregate(index_range(F.size(turns)), array(lit(0)), update_cuts)


def _cuts_to_spans(cuts: Column) -> Column:
    def to_span(start: Column, i: Column) -> Column:
        end = coalesce(get(cuts, i + 1), F.size("turns"))
        return struct(start.alias("first"), end.alias("end"))

    return transform(cuts, to_span)


def _last(items: Column, limit: Column) -> Column:
    return F.slice(items, greatest(F.size(items) - limit, lit(0)) + 1, limit)


def _last_turns_within_budget(turns: Column, budget: Column) -> Column:
    tokens = turns["tokens"]
    return F.filter(
        turns, lambda _, i: total(F.slice(tokens, i + 1, F.size(tokens))) <= budget
    )


def _render_turn(turn: Column) -> Column:
    return concat(lit(TURN_START), turn["role"], lit("\n"), turn["text"], lit(TURN_END))


def _loss_spans(repeated: Column, new: Column) -> Column:
    def add_turn(acc: Column, turn: Column) -> Column:
        end = acc["end"] + F.length(_render_turn(turn))
        length = F.length(turn["text"])
        span = struct(
            (end - len(TURN_END) - length).alias("start"), length.alias("length")
        )
        spans = when(turn["role"] == "assistant", array_append(acc["spans"], span))
        return struct(end.alias("end"), spans.otherwise(acc["spans"]).alias("spans"))

    offset = F.length(concat_ws("", transform(repeated, _render_turn)))
    empty = array().cast("array<struct<start int, length int>>")
    return aggregate(new, struct(offset.alias("end"), empty.alias("spans")), add_turn)[
        "spans"
    ]
