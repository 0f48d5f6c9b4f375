"""Queries that apply the corpus operators to the full tables in a data directory.

The directory contains ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, toxic),
``benchmark`` (item_id, text), ``embeddings`` (vec_id, embedding) and ``conversations`` (conv_id,
turn, role, text), each as ``<name>.parquet``. A query requires only the tables that it reads.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm import (
    chat,
    language,
    likelihood,
    mixing,
    quality,
    search,
    simhash,
    toxicity,
)
from rollbook.llm.chat_template import Tokenizer
from rollbook.llm.decontamination import with_benchmark_matches
from rollbook.llm.line_dedup import drop_duplicate_lines
from rollbook.sources.files import get_total_size
from rollbook.sources.scratch import materialize

TOXICITY_THRESHOLD = 0.7
QUALITY_THRESHOLD = 0.5
SOURCE_WEIGHTS = (5, 2, 1)
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"

_SMALL_BYTES_PER_CORE = 2**24


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents, repartitioning a small table that has too few files to use every core."""
    docs = read_table(spark, data_dir, "documents")
    num_cores = spark.sparkContext.defaultParallelism
    needs_repartition = len(docs.inputFiles()) < num_cores and (
        get_total_size(spark, f"{data_dir}/documents.parquet")
        < num_cores * _SMALL_BYTES_PER_CORE
    )
    return docs.repartition(num_cores, "doc_id") if needs_repartition else docs


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` assigns a document to ``fold``; false for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def repeated_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's lines that occur in at least ten documents, and hash the remaining text."""
    deduplicated_docs = drop_duplicate_lines(read_documents(spark, data_dir))
    digest = F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256")
    return deduplicated_docs.select("doc_id", "n_lines", "n_dropped", digest)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every hundredth id, find the ten other vectors with the highest integer inner product."""
    vectors = search.quantize_embeddings(read_table(spark, data_dir, "embeddings"))
    return search.top_k(vectors.filter(F.col("vec_id") % 100 == 0), vectors)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_documents(spark, data_dir).withColumn("held_out", in_fold(2, 4))
    model = language.fit_languages(docs.filter(~F.col("held_out")))
    return language.with_language(docs, model).selectExpr(
        "doc_id",
        "held_out",
        "nearest_language AS lang_pred",
        "similarity AS score",
        "rejected",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, and report the matched items and positions."""
    docs = read_documents(spark, data_dir)
    docs_with_matches = with_benchmark_matches(
        docs, read_table(spark, data_dir, "benchmark")
    )
    return docs_with_matches.select(
        "doc_id", "contaminated", F.size("matches").alias("n_matches"), "matches"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and ``keep`` flag, using no labelled data."""
    docs = read_documents(spark, data_dir)
    score = F.col("quality")
    return quality.with_quality(docs, quality.fit_quality(docs)).select(
        "doc_id",
        score.alias("score"),
        (score >= QUALITY_THRESHOLD).alias("keep"),
        "weak_label",
    )


def chat_round_trip(turns: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Write conversations as prefix trees, decode the stored tokens and hash each conversation.

    ``tokenizer_dir`` must contain ``VOCABULARY_FILE``. It defaults to the TOKENIZER_DIR environment
    variable.
    """
    tokenizer = Tokenizer(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / VOCABULARY_FILE
    )
    sequences = materialize(chat.pack_conversations(turns, tokenizer))
    return chat.compute_conversation_digests(
        chat.decode_sequences(sequences, tokenizer)
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Fit a toxicity model on the labels in ``data_dir``, holding out a third of them."""
    train_labels = read_table(spark, data_dir, "labels").filter(~in_fold(1, 3))
    docs = read_table(spark, data_dir, "documents")
    return toxicity.fit_toxicity(toxicity.sample_labelled_examples(docs, train_labels))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and toxic spans."""
    docs = read_documents(spark, data_dir)
    score = F.col("toxicity")
    return toxicity.with_toxicity(docs, toxicity_model(spark, data_dir)).select(
        "doc_id",
        in_fold(1, 3).alias("held_out"),
        score.alias("score"),
        (score >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        "toxic_spans",
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudo-likelihood and perplexity under a model of the full corpus."""
    model = likelihood.fit_masked_model(read_documents(spark, data_dir))
    return likelihood.compute_corpus_likelihoods(model)


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the lowest id among its near duplicates."""
    groups = simhash.find_near_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document contributes to a 150% mix with cyclic source weights 5, 2, 1."""
    docs = read_documents(spark, data_dir)
    doc_sizes = materialize(
        docs.select("doc_id", "source", mixing.word_count().alias("size"))
    )
    mixed_docs = mixing.mix_sources(
        doc_sizes, mixing.assign_cyclic_weights(doc_sizes, SOURCE_WEIGHTS)
    )
    return mixed_docs.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )
