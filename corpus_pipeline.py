"""Five-stage pipeline that builds a training mix from raw documents.

Each stage takes a Spark session, the previous stage's output, and the directory containing the
``documents``, ``labels`` and ``benchmark`` tables. All but the last preserve the input columns.
See each stage's operator for how it handles nulls, duplicate rows and empty tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm import decontamination, line_dedup, mixing, queries, simhash, toxicity
from rollbook.sources.scratch import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on ``labels``. Null texts are kept."""
    scored = toxicity.with_toxicity(
        _wrap_input_rows(docs), queries.toxicity_model(spark, sf_dir)
    )
    return scored.filter(F.col("toxicity") < queries.TOXICITY_THRESHOLD).select(
        "given.*"
    )


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines that appear in ten or more documents, keeping the first occurrence.

    Documents reduced to whitespace are dropped; documents that were already blank are kept.
    If present, ``n_chars`` is recomputed for modified documents.
    """
    cleaned = line_dedup.drop_duplicate_lines(_wrap_input_rows(docs), keep_first=True)
    is_modified = F.col("n_dropped") > 0
    updated_row = F.col("given").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        updated_row = updated_row.withField("n_chars", length)
    row = F.when(is_modified, updated_row).otherwise(F.col("given"))
    # The explode blocks predicate pushdown, so the filter does not rebuild the text a second time.
    rebuilt = cleaned.select("n_dropped", F.explode(F.array(row)).alias("given"))
    return rebuilt.filter(~is_modified | F.col("given.text").rlike(r"\S")).select(
        "given.*"
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each cluster of near duplicates."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a benchmark item or one of its long lines. Null texts are kept."""
    items = decontamination.expand_with_long_lines(
        queries.read_table(spark, sf_dir, "benchmark")
    )
    matched = decontamination.with_benchmark_matches(_wrap_input_rows(docs), items)
    return matched.filter(~F.col("contaminated")).select("given.*")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight, numbering each document's copies in ``copy``."""
    sized = docs.select(
        "doc_id",
        "source",
        mixing.word_count().alias("size"),
        F.struct("*").alias("given"),
    )
    mixed = mixing.mix_sources(
        sized, mixing.assign_cyclic_weights(docs, queries.SOURCE_WEIGHTS)
    )
    numbered_row = F.col("given").withField("copy", F.col("copy"))
    return (
        mixing.explode_copies(mixed)
        .select(numbered_row.alias("given"))
        .select("given.*")
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_boilerplate),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = queries.read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _wrap_input_rows(docs: DataFrame) -> DataFrame:
    """Select ID and text, nesting the input row in ``given`` so operators cannot overwrite it."""
    return docs.select("doc_id", "text", F.struct("*").alias("given"))
