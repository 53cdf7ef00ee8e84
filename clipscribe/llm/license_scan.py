"""License detection using phrase matching and a set-similarity join, in pure Spark SQL.

Texts are split into overlapping blocks of words. A block matches a template if it contains a given
fraction of the template's distinct words, in any order. With both sorted by ascending corpus
frequency, a matching pair must share a token in their prefixes, so only prefix tokens are joined.
Length and positional filters prune further candidates before the overlap is computed (Xiao et al.,
2008). None of the filters introduces false negatives.
"""

import math
import re
import string
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    broadcast,
    collect_list,
    concat,
    exists,
    explode,
    greatest,
    inline,
    lit,
    map_from_arrays,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
)

from clipscribe.errors import SetupError
from clipscribe.llm.frames import index_range, let, sanitized_text
from clipscribe.sources.scratch import pin

# (label, license name) pairs, matched as consecutive words.
PHRASES = (
    ("gpl", "gnu general public license"),
    ("apache", "apache license"),
    ("cc-by", "cc by"),
    ("mit", "mit license"),
)

# (label, excerpt) pairs taken from standard license notices.
TEMPLATES = (
    ("agpl", "GNU Affero General Public"),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("apache", "you may not use this file except in compliance with the License"),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification",
    ),
    ("cc-by", "Creative Commons Attribution 4.0 International License"),
    ("cc-by-nc", "CC BY-NC"),
    ("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    ("cc-by-sa", "CC BY-SA"),
    ("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    ("cc0", "CC0 1.0 Universal Public Domain Dedication"),
    (
        "gpl",
        "redistribute it and/or modify it under the terms of the GNU General Public License",
    ),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose",
    ),
    ("lgpl", "GNU Lesser General Public"),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy",
    ),
    (
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License",
    ),
    ("rights-reserved", "All rights reserved"),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_TEMPLATE_PREFIX_SCHEMA = pa.schema(
    {
        "token": pa.int32(),
        "label": pa.string(),
        "template": pa.list_(pa.int32()),
        "template_rest": pa.int32(),
        "needed": pa.int32(),
    }
)

LabelledTexts = Sequence[tuple[str, str]]


def scan_licenses(
    docs: DataFrame,
    phrases: LabelledTexts = PHRASES,
    templates: LabelledTexts = TEMPLATES,
    threshold: float = 0.85,
    stride: int = 24,
) -> DataFrame:
    """Detect license names and notices in each row's text.

    Returns ``doc_id``, ``n_words``, ``mentions`` (zero-based ``word`` offset and ``label`` of each
    phrase), ``matches`` (starting ``word``, ``label`` and ``containment`` of each matching
    block-template pair), ``labels`` (sorted union of both) and ``score`` (1 if there is a mention,
    otherwise the highest containment, or 0). Null or empty text has no mentions or matches. Rows
    are scanned independently, regardless of ``doc_id``.

    Args:
        templates: Labelled notices. They are broadcast, and one count per distinct word is
            collected to the driver.
        stride: Number of words between block starts. Blocks are twice this long, so any passage
            of up to ``stride`` words fits entirely within a block.
    """
    token_sets = [(label, set(_words(text))) for label, text in templates]
    if not (
        0 < threshold <= 1 and token_sets and all(words for _, words in token_sets)
    ):
        raise SetupError(
            "the threshold must be in (0, 1], and every template needs a word"
        )
    vocabulary = sorted(set().union(*(words for _, words in token_sets)))

    def extract_features(words: Column) -> Column:
        return struct(
            size(words).cast("long").alias("n_words"),
            _find_mentions(words, phrases).alias("mentions"),
            _build_token_blocks(words, vocabulary, stride).alias("blocks"),
        )

    lowercased = translate(
        sanitized_text(), string.ascii_uppercase, string.ascii_lowercase
    )
    features = let(
        regexp_extract_all(lowercased, lit(_WORD_PATTERN), 0), extract_features
    )
    features_df = pin(
        docs.select("doc_id", features.alias("found")).select(
            monotonically_increasing_id().alias("row"), "doc_id", "found.*"
        )
    )
    blocks = features_df.select("row", inline("blocks"))
    match = struct("word", "label", "containment")
    matches = (
        _containment_join(
            blocks, token_sets, _rank_by_frequency(blocks, vocabulary), threshold
        )
        .groupBy("row")
        .agg(sort_array(collect_list(match)).alias("matches"))
    )
    return (
        features_df.join(matches, "row", "left")
        .selectExpr(
            "doc_id", "n_words", "mentions", "coalesce(matches, array()) AS matches"
        )
        .selectExpr(
            "*",
            "sort_array(array_union(mentions.label, matches.label)) AS labels",
            "IF(size(mentions) > 0, 1D, coalesce(array_max(matches.containment), 0D)) AS score",
        )
    )


def _words(text: str) -> list[str]:
    return re.findall(_WORD_PATTERN, text.encode().lower().decode())


def _find_mentions(words: Column, phrases: LabelledTexts) -> Column:
    def find_phrase(label: str, phrase: list[str]) -> Column:
        starts = F.filter(
            index_range(when(array_contains(words, phrase[0]), size(words))),
            lambda start: F.slice(words, start + 1, len(phrase)) == lit(phrase),
        )
        label_col = lit(label).alias("label")
        return transform(starts, lambda start: struct(start.alias("word"), label_col))

    empty = array().cast("array<struct<word int, label string>>")
    return sort_array(
        concat(empty, *(find_phrase(label, _words(text)) for label, text in phrases))
    )


def _build_token_blocks(words: Column, vocabulary: list[str], stride: int) -> Column:
    """Return each block's starting ``word`` offset and distinct ``tokens``.

    Out-of-vocabulary words are dropped because they cannot match any template.
    """

    def split_into_blocks(masked_words: Column) -> Column:
        def build_block(start: Column) -> Column:
            tokens = array_compact(
                array_distinct(F.slice(masked_words, start + 1, 2 * stride))
            )
            return struct(start.alias("word"), tokens.alias("tokens"))

        return transform(index_range(size(masked_words), stride), build_block)

    return let(
        transform(words, lambda word: when(word.isin(vocabulary), word)),
        split_into_blocks,
    )


def _rank_by_frequency(blocks: DataFrame, vocabulary: list[str]) -> dict[str, int]:
    """Rank tokens by the number of blocks that contain them, rarest first."""
    counts = dict(blocks.select(explode("tokens")).groupBy("col").count().collect())
    rarest_first = sorted(vocabulary, key=lambda token: counts.get(token, 0))
    return {token: rank for rank, token in enumerate(rarest_first)}


def _containment_join(
    blocks: DataFrame,
    templates: Sequence[tuple[str, set[str]]],
    ranks: dict[str, int],
    threshold: float,
) -> DataFrame:
    """Return one row per block-template pair whose containment meets ``threshold``."""
    prefixes = []
    for label, words in templates:
        template = sorted(ranks[word] for word in words)
        required_overlap = max(1, math.ceil(threshold * len(template) - 1e-9))
        for position, token in enumerate(
            template[: len(template) - required_overlap + 1]
        ):
            prefixes.append(
                (token, label, template, len(template) - position, required_overlap)
            )
    min_overlap = min(required_overlap for *_, required_overlap in prefixes)
    prefixes = pa.table(list(zip(*prefixes)), schema=_TEMPLATE_PREFIX_SCHEMA)

    prefix_ranks = set(prefixes["token"].to_pylist())
    prefix_words = [word for word, rank in ranks.items() if rank in prefix_ranks]
    rank_map = map_from_arrays(lit(list(ranks)), lit(list(ranks.values())))
    sorted_ranks = sort_array(transform("tokens", lambda word: rank_map[word]))
    block_prefix = F.slice(
        "tokens", 1, greatest(size("tokens") - min_overlap + 1, lit(0))
    )
    return (
        blocks.filter(exists("tokens", lambda word: word.isin(prefix_words)))
        .withColumn("tokens", sorted_ranks)
        .select("*", posexplode(block_prefix).alias("position", "token"))
        .join(broadcast(blocks.sparkSession.createDataFrame(prefixes)), "token")
        .filter("size(tokens) >= needed")
        .filter("least(size(tokens) - position, template_rest) >= needed")
        .withColumn("shared", array_intersect("tokens", "template"))
        .filter("size(shared) >= needed AND token = array_min(shared)")
        .selectExpr(
            "row", "word", "label", "size(shared) / size(template) AS containment"
        )
    )
