"""Shared DataFrame helpers for the text operators."""

import os
from collections.abc import Callable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    sequence,
    sha2,
    substring,
    transform,
    unhex,
    when,
)
from pyspark.sql.types import StructType

from clipscribe.errors import SetupError
from clipscribe.llm.arrays import iter_slices
from clipscribe.llm.worker_memory import releases_memory

# Maps an array of non-null texts to named arrays of the same length.
Kernel = Callable[[pa.Array], Mapping[str, pa.Array]]


def sanitized_text() -> Column:
    """Return the ``text`` column, replacing null with "" and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(col("text").cast("string")), lit(""))


def text_digest() -> Column:
    """Return a 128-bit hash of the text, used to distinguish rows with the same ``doc_id``."""
    return unhex(substring(sha2(sanitized_text(), 256), 1, 32))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda in ``body`` uses it."""
    return transform(array(value), lambda x: body(x))[0]


def index_range(stop: Column, step: int = 1) -> Column:
    """Return ``range(0, stop, step)`` as an array, empty if ``stop`` is zero or negative."""
    indices = sequence(lit(0), stop - 1, lit(step))
    return when(stop > 0, indices).otherwise(array().cast("array<int>"))


def total(values: Column) -> Column:
    return aggregate(values, lit(0).cast("long"), lambda acc, x: acc + x)


def unique_column_name(df: DataFrame, name: str) -> str:
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def with_kernel_columns(
    docs: DataFrame,
    schema_ddl: str,
    make_kernel: Callable[[], Kernel],
    slice_bytes: int = 1 << 20,
) -> DataFrame:
    """Add the columns that a kernel computes from ``text``. Other columns stay in the JVM.

    Each task creates one kernel and calls it on slices of about ``slice_bytes``. Individual texts
    are never split.
    """
    schema = StructType.fromDDL(schema_ddl)
    names = schema.names

    @releases_memory
    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = make_kernel()
        for batch in batches:
            for texts in iter_slices(batch, slice_bytes):
                columns = kernel(texts)
                yield pa.StructArray.from_arrays(
                    [columns[name] for name in names], names
                )

    # Mark the UDF nondeterministic so Catalyst does not duplicate it in every filter on its result.
    kernel_udf = arrow_udf(apply_kernel, schema).asNondeterministic()
    result_col = unique_column_name(docs, "computed")
    result_df = docs.withColumn(result_col, kernel_udf(sanitized_text()))
    return result_df.withColumns({name: col(result_col)[name] for name in names}).drop(
        result_col
    )


def get_tokenizer_path(filename: str) -> str:
    """Resolve ``filename`` against the directory in the TOKENIZER_DIR environment variable."""
    if not (tokenizer_dir := os.environ.get("TOKENIZER_DIR")):
        raise SetupError(
            f"pass the tokenizer's path, or set TOKENIZER_DIR to the folder of {filename}"
        )
    return os.path.join(tokenizer_dir, filename)
