"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rollbook.llm.text import chunk_texts
from rollbook.operators.joins import can_broadcast
from rollbook.sources.scratch import materialize_with_metrics

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def sanitized_text() -> Column:
    """Return ``text`` with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.coalesce(F.make_valid_utf8("text"), F.lit("")).alias("text")


def document_key() -> Column:
    """Return a composite key of ``doc_id`` and text hash, since ids may be null or duplicated."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a DDL string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"_{uuid4().hex}"


def map_text_batches(
    docs: DataFrame, func: Callable[[list[str]], Mapping], output_ddl: str
) -> DataFrame:
    """Apply ``func`` to batches of complete texts and add the named columns it returns.

    Only the text column is sent to the Python workers, and no shuffle is needed.
    """
    return map_column_batches(docs, sanitized_text(), func, output_ddl)


def map_column_batches(
    df: DataFrame, input_col: Column, func: Callable[[list], Mapping], output_ddl: str
) -> DataFrame:
    """Apply ``func`` to batches of any string or binary column, as in ``map_text_batches``."""
    schema = arrow_schema(output_ddl)
    result_col = temp_column_name()

    @F.arrow_udf(StructType.fromDDL(output_ddl))
    def process_batch(batch: pa.Array) -> pa.Array:
        results = [
            pa.RecordBatch.from_pydict(func(chunk), schema)
            for chunk in chunk_texts(batch)
        ]
        return pa.concat_batches(results).to_struct_array()

    # The generator blocks predicate pushdown, so filtering on a result never runs the UDF twice.
    result_df = df.select(
        "*", F.explode(F.array(process_batch(input_col))).alias(result_col)
    )
    return result_df.drop(*schema.names).select("*", f"{result_col}.*").drop(result_col)


@contextmanager
def small_batches(spark: SparkSession, batch_bytes: int = 2**21) -> Iterator[None]:
    """Temporarily limit the Arrow batch size, unless the session already configures it.

    Small buffers are reused, whereas each large batch allocates new memory from the OS.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is not None:
        yield
        return
    spark.conf.set(BATCH_BYTES_SETTING, batch_bytes)
    try:
        yield
    finally:
        spark.conf.unset(BATCH_BYTES_SETTING)


def broadcast_if_small(df: DataFrame, row_bytes: Column | int) -> DataFrame:
    """Materialize ``df`` and add a broadcast hint only if its measured size is within the limit.

    Larger tables fall back to a shuffle join, where adaptive query execution handles skewed keys.
    """
    materialized, metrics = materialize_with_metrics(df, size=F.sum(F.lit(row_bytes)))
    return (
        F.broadcast(materialized)
        if can_broadcast(df.sparkSession, metrics["size"])
        else materialized
    )


def join_as_struct(
    df: DataFrame, join_key: Column, lookup_df: DataFrame, output_col: str
) -> DataFrame:
    """Left join ``lookup_df`` on its first column, adding the matched row as struct ``output_col``."""
    struct_df = lookup_df.select(F.struct("*").alias(output_col))
    return df.join(
        struct_df, join_key == F.col(output_col)[lookup_df.columns[0]], "left"
    )


def bounded_sample(examples: DataFrame, max_rows: int, max_chars: int) -> DataFrame:
    """Sample up to ``max_rows`` distinct training texts and ``max_chars`` code points per ``label``.

    Sampling is by text hash, so it is deterministic and duplicate texts count once. Rows are
    downsampled before the shuffle, so no task has to process every row of a large label.
    """
    label_counts = broadcast_if_small(examples.groupBy("label").count(), row_bytes=64)
    sample_key = F.shiftrightunsigned(F.xxhash64("text"), 11) / 2**53
    cumulative_window = Window.partitionBy("label").orderBy("draw")
    return (
        examples.withColumn("draw", sample_key)
        .join(label_counts, "label")
        .where(
            (F.col("draw") * F.col("count") < 2 * max_rows)
            & (F.length("text") <= max_chars)
        )
        .dropDuplicates(["label", "draw"])
        .withColumn("rows", F.count("*").over(cumulative_window))
        .withColumn("chars", F.sum(F.length("text")).over(cumulative_window))
        .where((F.col("rows") <= max_rows) & (F.col("chars") <= max_chars))
        .select(*examples.columns)
    )
