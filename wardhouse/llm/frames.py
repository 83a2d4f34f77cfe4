"""DataFrame helpers shared by the operators."""

from collections.abc import Callable
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.llm.arrays import SLICE_BYTES, iter_text_slices
from wardhouse.llm.memory import release_session_memory
from wardhouse.operators.joins import join_group_values
from wardhouse.session import session_defaults
from wardhouse.sources.scratch import Scratch

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sanitize_text(text: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with the Unicode replacement character."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def word_count(text: Column | str = "text") -> Column:
    """Count the words in a text, returning 0 for null."""
    return F.regexp_count(sanitize_text(text), F.lit(WORD_PATTERN)).cast("long")


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few text slices, unless the session already sets a limit.

    By default a batch can reach 64 MB, and the JVM and Python each hold several copies off-heap. Spark reads the
    setting at execution time, so it must stay set after the call that builds the plan returns.
    """
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(config_key, None) is None:
        spark.conf.set(config_key, 7 * SLICE_BYTES // 4)


def map_texts(
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    text: Column | str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply `func` as an Arrow UDF on size-limited slices. It receives non-null texts and returns one value per text."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(text_slice) for _, text_slice in iter_text_slices(texts, slice_bytes)]
        )

    limit_arrow_batch_size(SparkSession.active())
    # Mark the UDF nondeterministic, or Spark inlines it into every filter on its result and evaluates it twice.
    return F.arrow_udf(apply, result_type).asNondeterministic()(sanitize_text(text))


def temp_column_name() -> str:
    """Generate a unique name for a temporary column."""
    return f"_{uuid4().hex}"


def expand_struct(rows: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct's fields into top-level columns, replacing existing columns with the same names."""
    temp_col = temp_column_name()
    df = rows.withColumn(temp_col, struct_col)
    return df.withColumns(
        {field: F.col(temp_col)[field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def store(scratch: Scratch, rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame in shared scratch storage, then release the shuffle files and memory used to compute it."""
    with session_defaults(
        rows.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        stored = scratch.store(rows)
    release_session_memory(rows.sparkSession)
    return stored


def join_groups(
    scratch: Scratch, rows: DataFrame, groups: DataFrame, join_key: str, size_col: str
) -> DataFrame:
    """Inner join `rows` to `groups`. Rows with hot keys, identified by `size_col`, are not shuffled."""
    return join_group_values(rows, store(scratch, groups), join_key, size_col).filter(
        F.col(size_col).isNotNull()
    )


def deterministic_uniform(*cols: Column | str) -> Column:
    """Hash the given columns to a deterministic, uniformly distributed value in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*cols), 11) / 2**53
