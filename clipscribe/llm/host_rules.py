"""Document-level and host-level quality rules, using only built-in Spark SQL functions."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    get,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
)

from clipscribe.llm.frames import index_range, let, total, sanitized_text
from clipscribe.operators.joins import lookup_join
from clipscribe.sources.scratch import pin

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_PATTERN = r"[#*$%&|<>]"
# Captures the host of a URL or bare domain, excluding scheme, user info, "www.", port and path.
_HOST_PATTERN = r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\.)?([^/?#:]*)"

# Minimum and maximum effective sample size of the prior, in documents.
_PRIOR_WEIGHT_BOUNDS = 2.0, 1000.0


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for rejecting low-quality documents and hosts.

    Attributes:
        max_repeat_percent: Maximum percentage of words in repeated n-grams (n = ``repeat_words``).
        max_symbol_percent: Maximum number of ``#*$%&|<>`` symbols per 100 words.
        max_dup_line_percent: Maximum percentage of non-blank lines that duplicate an earlier line.
        max_host_rate: Maximum smoothed failure rate for a trusted host.
    """

    min_words: int = 20
    repeat_words: int = 8
    max_repeat_percent: int = 30
    max_symbol_percent: int = 30
    max_dup_line_percent: int = 50
    max_host_rate: float = 0.5


def evaluate_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules(), url_col: str = "source"
) -> DataFrame:
    """Return each row's text statistics, failed rules, host failure rate and ``kept`` flag.

    ``host_rate`` is the host's fraction of failing rows, smoothed towards the global rate with a
    beta prior fitted on all hosts, so that a few bad pages do not exclude a small host. A row is
    kept if it passes every rule and its host is trusted. ``base_failed`` covers only the length
    and repetition rules.

    Null or empty text has no words and fails. Duplicate rows are counted separately. Rows with a
    null or empty ``url_col`` have no host, so only the document-level rules apply.

    Args:
        url_col: Name of the column containing the URL or domain.
    """
    evaluated = pin(_apply_document_rules(docs, rules, url_col))
    host_stats = pin(
        evaluated.filter("host != ''")
        .groupBy("host")
        .agg(
            count("*").alias("docs"),
            count_if(size("failed_rules") > 0).alias("failures"),
        )
    )
    alpha, beta = fit_beta_prior(host_stats)
    rate = (col("failures") + alpha) / (col("docs") + alpha + beta)
    is_trusted = coalesce(col("host_rate") <= rules.max_host_rate, lit(True))
    return lookup_join(
        evaluated, host_stats.select("host", rate.alias("host_rate")), ["host"]
    ).withColumn("kept", (size("failed_rules") == 0) & is_trusted)


def fit_beta_prior(host_stats: DataFrame) -> tuple[float, float]:
    """Estimate alpha and beta from per-host ``docs`` and ``failures`` by the method of moments.

    The prior's weight depends on overdispersion: the variance in host rates beyond sampling noise.
    """
    num_hosts, num_docs, num_failures, squared_docs, squared_failures = (
        host_stats.selectExpr(
            "count(*)",
            "sum(docs)",
            "sum(failures)",
            "sum(pow(docs, 2))",
            "sum(pow(failures, 2) / docs)",
        ).first()
    )
    if num_hosts < 2 or num_docs == num_hosts or num_failures in (0, num_docs):
        return 1.0, 1.0
    mean = num_failures / num_docs
    chi2 = (squared_failures - num_failures * mean) / (mean * (1 - mean))
    correlation = (chi2 - (num_hosts - 1)) / (
        num_docs - squared_docs / num_docs - (num_hosts - 1)
    )
    lower, upper = _PRIOR_WEIGHT_BOUNDS
    weight = min(max(1 / correlation - 1, lower), upper) if correlation > 0 else upper
    return mean * weight, (1 - mean) * weight


def _apply_document_rules(
    docs: DataFrame, rules: QualityRules, url_col: str
) -> DataFrame:
    def compute_word_stats(words: Column) -> Column:
        return struct(
            size(words).cast("long").alias("n_words"),
            length(concat_ws("", words)).cast("long").alias("word_chars"),
            _count_repeated_words(words, rules.repeat_words).alias("n_repeat_words"),
        )

    def compute_line_stats(lines: Column) -> Column:
        num_lines = size(lines).cast("long")
        num_duplicates = num_lines - size(array_distinct(lines))
        return struct(num_lines.alias("n_lines"), num_duplicates.alias("n_dup_lines"))

    host = coalesce(regexp_extract(F.lower(trim(url_col)), _HOST_PATTERN, 1), lit(""))
    lines = F.filter(split("text", "\n"), lambda line: line.rlike(_WORD_PATTERN))
    doc_stats = (
        docs.select("doc_id", host.alias("host"), sanitized_text().alias("text"))
        .select(
            "doc_id",
            "host",
            let(
                regexp_extract_all("text", lit(_WORD_PATTERN), 0), compute_word_stats
            ).alias("words"),
            let(lines, compute_line_stats).alias("lines"),
            regexp_count("text", lit(_SYMBOL_PATTERN)).cast("long").alias("n_symbols"),
        )
        .select("doc_id", "host", "words.*", "lines.*", "n_symbols")
    )
    violations = {
        "short": col("n_words") < rules.min_words,
        "repetitive": _exceeds_percent(
            "n_repeat_words", rules.max_repeat_percent, "n_words"
        ),
        "symbols": _exceeds_percent("n_symbols", rules.max_symbol_percent, "n_words"),
        "repeated_lines": _exceeds_percent(
            "n_dup_lines", rules.max_dup_line_percent, "n_lines"
        ),
    }
    failed_rules = array_compact(
        array(*(when(cond, name) for name, cond in violations.items()))
    )
    return doc_stats.withColumns(
        {
            "base_failed": violations["short"] | violations["repetitive"],
            "failed_rules": failed_rules,
        }
    )


def _exceeds_percent(count_col: str, percent: int, total_col: str) -> Column:
    return 100 * col(count_col) > percent * col(total_col)


def _count_repeated_words(words: Column, n: int) -> Column:
    """Count the words covered by an n-gram that occurs at least twice."""

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            prev_entry = get(sorted_ngrams, i - 1)
            next_entry = get(sorted_ngrams, i + 1)
            return (entry["run"] == prev_entry["run"]) | (
                entry["run"] == next_entry["run"]
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        lengths = transform(
            starts, lambda pos, i: least(get(starts, i + 1) - pos, lit(n))
        )
        return total(lengths)

    def count_from_ngrams(ngrams: Column) -> Column:
        indexed = transform(
            ngrams, lambda ngram, i: struct(ngram.alias("run"), i.alias("start"))
        )
        has_duplicates = size(array_distinct(ngrams)) < size(ngrams)
        duplicate_starts = let(sort_array(indexed), find_duplicate_starts)
        return when(
            has_duplicates, let(duplicate_starts, count_covered_words)
        ).otherwise(0)

    def build_ngram(start: Column) -> Column:
        return concat_ws(" ", F.slice(words, start + 1, n))

    return let(
        transform(index_range(size(words) - n + 1), build_ngram), count_from_ngrams
    )
