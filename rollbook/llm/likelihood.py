"""Score documents by masked pseudo-likelihood (Salazar et al., 2020) under a corpus language model.

A window network predicts each word from its left and right context. Frequent words get dedicated
tokens. All other words share tokens by suffix, and split the token's probability in proportion to
their exact corpus counts, so the vocabulary size is unbounded.

Texts are tokenized once and materialized. Training and scoring read only that compact table.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.logic import coalesce_zero
from rollbook.llm.frames import (
    document_key,
    broadcast_if_small,
    small_batches,
    sanitized_text,
    map_column_batches,
    map_text_batches,
)
from rollbook.llm.text import TextBatch, WordBatch, chunk_texts
from rollbook.llm.window_network import BRANCHES, RADIUS, WindowNetwork
from rollbook.sources.scratch import materialize

_ENCODED_SCHEMA = (
    "n_words long, tokens binary, log_shares double, rare_words array<long>"
)
_UNSEEN_COUNT = 0.5
_CHUNKS_PER_COUNT = 256
_ENDING_LENGTH, _ENDING_BITS = 3, 16
# Fixed-point unit. Weights and logs are summed as integers so that the result is order-independent.
_UNIT = 2.0**-20
# Inclusive range of hash buckets (out of 8) read by each training phase. The short warm-up phase
# gives all tasks the same initial features; otherwise their weights would not average well.
_PHASES = ((0, 0), (1, 7))


@dataclass
class Vocabulary:
    """The most frequent words, stored as sorted ``keys`` with their ``tokens`` and ``counts``.

    The last quarter of the tokens is shared. ``token_counts`` covers every word in the corpus.
    """

    keys: np.ndarray
    tokens: np.ndarray
    counts: np.ndarray
    token_counts: np.ndarray

    def encode(self, texts: list[str]) -> dict[str, list | np.ndarray | pa.Array]:
        """Return each text's packed ``tokens`` and the sum of log P(word | token) over its words.

        Out-of-vocabulary words are treated as unseen here and returned in ``rare_words``.
        """
        words = WordBatch(TextBatch(texts))
        num_tokens = len(self.token_counts)
        keys = _hash_words(words)
        order = np.argsort(keys)
        indices = np.empty_like(order)
        indices[order] = self.keys[:-1].searchsorted(keys[order])
        tokens = self.tokens.take(indices)
        counts = self.counts.take(indices)
        rare = np.flatnonzero(self.keys.take(indices) != keys)
        tokens[rare], counts[rare] = (
            _assign_shared_tokens(keys[rare], num_tokens),
            _UNSEEN_COUNT,
        )
        packed = tokens.astype(np.min_scalar_type(num_tokens))
        return {
            "n_words": words.counts,
            "tokens": [
                packed[start:end].tobytes() for start, end in pairwise(words.bounds)
            ],
            "log_shares": words.sum_of(np.log(counts / self.token_counts.take(tokens))),
            "rare_words": pa.ListArray.from_arrays(
                rare.searchsorted(words.bounds), keys[rare]
            ),
        }


@dataclass
class MaskedModel:
    """Trained network ``weights`` with the vocabulary, full word counts and encoded ``corpus``."""

    weights: np.ndarray
    vocabulary: Vocabulary
    word_counts: DataFrame
    corpus: DataFrame


def fit_masked_model(
    docs: DataFrame, epochs: int = 1, token_digits: int = 3, listed_words: int = 2**18
) -> MaskedModel:
    """Count the words in ``docs`` (``doc_id``, ``text``) and train a model for ``epochs`` epochs.

    Each task trains a copy of the network on its partition, and Spark averages the weights after
    every phase (McDonald et al., 2010). There are ``16 ** token_digits`` tokens. Counts for the
    ``listed_words`` most frequent words are sent to the tasks, and the rest stay in a DataFrame.
    ``listed_words`` does not affect scores as long as it is at least the number of tokens. A corpus
    with no words gives a uniform distribution over tokens.
    """
    partial_counts = docs.select(sanitized_text()).mapInArrow(
        _count_words, "key long, count long"
    )
    with small_batches(docs.sparkSession):
        word_counts = materialize(
            partial_counts.groupBy("key").agg(F.sum("count").alias("count"))
        )
    vocabulary = _build_vocabulary(word_counts, BRANCHES**token_digits, listed_words)
    corpus = _encode_documents(docs, vocabulary)
    weights = WindowNetwork(vocabulary.token_counts).weights
    for first_bucket, last_bucket in _PHASES * epochs:
        train_df = corpus.filter(
            F.pmod("document.text_hash", 8).between(first_bucket, last_bucket)
        ).select("tokens")
        train_fn = partial(
            _train_partition, token_counts=vocabulary.token_counts, weights=weights
        )
        mean_delta = F.sum(
            F.col("change").cast("decimal(18,0)") * F.col("words")
        ) / F.sum("words")
        updates = (
            train_df.mapInArrow(train_fn, "place long, change long, words long")
            .groupBy("place")
            .agg(mean_delta.cast("double").alias("change"))
            .toArrow()
        )
        weights[updates["place"].to_numpy()] += _UNIT * updates["change"].to_numpy()
    return MaskedModel(weights, vocabulary, word_counts, corpus)


def compute_pseudo_likelihoods(docs: DataFrame, model: MaskedModel) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``log_likelihood`` and ``perplexity`` for each document.

    ``log_likelihood`` sums the natural log-probability of every word in the full ``text`` given
    its context. ``perplexity`` is exp(-log_likelihood / n_words); lower is more typical.
    Words absent from the training corpus get a pseudocount of 0.5.

    A text that is null or has no words gets 0 words, log-likelihood 0 and null perplexity. Ids may
    be null, and duplicate rows are preserved. Other columns are ignored. Empty input gives empty
    output.
    """
    return _score_documents(_encode_documents(docs, model.vocabulary), model)


def compute_corpus_likelihoods(model: MaskedModel) -> DataFrame:
    """Score the training corpus like ``compute_pseudo_likelihoods``, without rereading its texts."""
    return _score_documents(model.corpus, model)


def _encode_documents(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    keyed_docs = docs.select(document_key().alias("document"), "text")
    with small_batches(docs.sparkSession):
        return materialize(
            map_text_batches(keyed_docs, vocabulary.encode, _ENCODED_SCHEMA).drop(
                "text"
            )
        )


def _score_documents(encoded_docs: DataFrame, model: MaskedModel) -> DataFrame:
    score_fn = partial(
        _score_batch,
        network=WindowNetwork(model.vocabulary.token_counts, model.weights),
    )
    scored_docs = map_column_batches(
        encoded_docs, F.col("tokens"), score_fn, "log_tokens double"
    ).selectExpr("document", "n_words", "log_tokens + log_shares AS log_likelihood")
    # Encoding treated all rare words as unseen. Correct those in the corpus using their true counts.
    correction = (
        F.round(F.log(F.col("count") / _UNSEEN_COUNT) / _UNIT)
        .cast("long")
        .alias("gain")
    )
    corrections_df = (
        encoded_docs.select("document", F.explode("rare_words").alias("key"))
        .join(
            broadcast_if_small(
                model.word_counts.select("key", correction), row_bytes=64
            ),
            "key",
        )
        .drop("key")
    )
    doc_correction = _UNIT * coalesce_zero(F.sum("gain")) / F.count("n_words")
    return (
        scored_docs.unionByName(corrections_df, allowMissingColumns=True)
        .groupBy("document")
        .agg(
            F.count("n_words").alias("rows"),
            F.max("n_words").alias("n_words"),
            (F.max("log_likelihood") + doc_correction).alias("log_likelihood"),
        )
        .withColumn("row", F.explode(F.sequence(F.lit(1), "rows")))
        .select("document.doc_id", "n_words", "log_likelihood")
        .withColumn("perplexity", F.exp(-F.try_divide("log_likelihood", "n_words")))
    )


def _score_batch(packed: list[bytes], network: WindowNetwork) -> dict[str, np.ndarray]:
    tokens = _unpack_tokens(packed, network.padding)
    text_offsets = np.flatnonzero(tokens == network.padding)[::RADIUS]
    return {
        "log_tokens": np.add.reduceat(
            network.log_probabilities(tokens), text_offsets, dtype=float
        )
    }


def _unpack_tokens(packed: list[bytes], padding: int) -> np.ndarray:
    """Concatenate the texts' tokens, left-padding each so that no window spans two texts."""
    separator = np.full(RADIUS, padding, np.min_scalar_type(padding))
    return np.frombuffer(separator.tobytes().join([b"", *packed]), separator.dtype)


def _hash_words(words: WordBatch) -> np.ndarray:
    """Hash each word so that the lowest bits depend only on its suffix."""
    suffix_hashes = words.suffixes(_ENDING_LENGTH) >> (64 - _ENDING_BITS)
    return (words.hashes << _ENDING_BITS | suffix_hashes).view(np.int64)


def _assign_shared_tokens(keys: np.ndarray, num_tokens: int) -> np.ndarray:
    return num_tokens - 1 - (keys & (num_tokens // 4 - 1))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    keys = (
        _hash_words(WordBatch(TextBatch(chunk)))
        for batch in batches
        for chunk in chunk_texts(batch["text"])
    )
    while key_chunks := list(islice(keys, _CHUNKS_PER_COUNT)):
        yield pa.record_batch(
            pa.chunked_array(key_chunks).value_counts().flatten(), ["key", "count"]
        )


def _build_vocabulary(
    word_counts: DataFrame, num_tokens: int, listed_words: int
) -> Vocabulary:
    suffix_bucket = F.pmod("key", num_tokens // 4)
    magnitude = F.length(F.bin("count")) - 1
    histogram = (
        word_counts.groupBy(suffix_bucket.alias("key"), magnitude.alias("magnitude"))
        .agg(F.sum("count").alias("count"), F.count("*").alias("words"))
        .toArrow()
    )
    # Prefilter words too rare for the vocabulary, or the top-k merge would process all of them.
    cumulative_words = np.cumsum(
        np.bincount(histogram["magnitude"], histogram["words"])[::-1]
    )
    min_count = 2 ** max(int((cumulative_words >= listed_words).sum()) - 1, 0)
    ranked_words = word_counts.filter(F.col("count") >= min_count).orderBy(
        F.desc("count"), "key"
    )
    top_words = ranked_words.limit(listed_words).toArrow()
    # Append a sentinel key so that the vocabulary is never empty.
    keys = np.append(top_words["key"].to_numpy(), np.iinfo(np.int64).max)
    counts = np.append(top_words["count"].to_numpy(), 0).astype(np.float64)
    tokens = _assign_shared_tokens(keys, num_tokens)
    token_counts = np.full(num_tokens, _UNSEEN_COUNT)
    shared_tokens = _assign_shared_tokens(histogram["key"].to_numpy(), num_tokens)
    token_counts += np.bincount(shared_tokens, histogram["count"], num_tokens)
    dedicated_ids = np.arange(min(len(top_words), num_tokens - num_tokens // 4))
    np.subtract.at(token_counts, tokens[dedicated_ids], counts[dedicated_ids])
    tokens[dedicated_ids], token_counts[dedicated_ids] = (
        dedicated_ids,
        counts[dedicated_ids],
    )
    order = np.argsort(keys)
    return Vocabulary(keys[order], tokens[order], counts[order], token_counts)


def _train_partition(
    batches: Iterator[pa.RecordBatch], token_counts: np.ndarray, weights: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Train on one partition and yield each weight's delta with the number of training words."""
    network = WindowNetwork(token_counts, weights)
    num_words = 0
    for batch in batches:
        for chunk in chunk_texts(batch["tokens"]):
            tokens = _unpack_tokens(chunk, network.padding)
            network.learn(tokens)
            num_words += len(tokens) - RADIUS * len(chunk)
    if num_words:
        deltas = np.rint((network.weights - weights) / _UNIT).astype(np.int64)
        columns = [np.arange(len(deltas)), deltas, np.full(len(deltas), num_words)]
        yield pa.record_batch(columns, ["place", "change", "words"])
