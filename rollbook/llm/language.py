"""Nearest-centroid language identification on TF-IDF character n-gram vectors."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.llm.frames import (
    arrow_schema,
    bounded_sample,
    sanitized_text,
    map_text_batches,
)
from rollbook.llm.text import MARK, SMALL, TextBatch, chunk_texts

UNDETERMINED = "und"
MAX_CENTROIDS = 1024

_LONGEST_NGRAM, _BITS = 3, 16
_BUCKETS = 2**_BITS
_CLUSTERING_PASSES = 8
_CLUSTER_SCHEMA = (
    "language string, share double, centroid array<float>, radius array<double>"
)


@dataclass
class LanguageModel:
    """Nearest-centroid language classifier.

    Each centroid has an entry in ``languages``, a column in ``centroids`` and a row in ``radii``.
    A radius is the rejection threshold on the log-odds of the cosine distance. Short texts are far
    from every centroid, so it is stored as an intercept and a slope over the log letter count,
    plus a floor that applies from the median training example length upwards.
    """

    idf: np.ndarray
    languages: list[str]
    centroids: np.ndarray
    radii: np.ndarray

    def identify(self, texts: list[str]) -> dict[str, np.ndarray]:
        """Return the nearest language, cosine similarity and rejection flag for each text."""
        nearest = np.full(len(texts), UNDETERMINED, object)
        cosines = np.zeros(len(texts))
        rejected = np.ones(len(texts), bool)
        for row, num_letters, buckets, values in (
            _iter_tfidf_vectors(texts, self.idf) if self.languages else ()
        ):
            similarities = values @ self.centroids.take(buckets, axis=0)
            best = similarities.argmax()
            intercept, slope, floor = self.radii[best]
            radius = max(intercept + slope * np.log(num_letters), floor)
            nearest[row], cosines[row] = self.languages[best], min(
                similarities[best], 1.0
            )
            rejected[row] = _distance_log_odds(cosines[row]) > radius
        return {
            "nearest_language": nearest,
            "similarity": cosines,
            "rejected": rejected,
        }


def fit_languages(
    examples: DataFrame,
    centroids_per_language: int = 3,
    sample_rows: int = 1000,
    sample_chars: int = 2**22,
) -> LanguageModel:
    """Fit a classifier on examples with a non-null ``lang`` and at least one letter in ``text``.

    Document frequencies are computed over all labelled examples. Each language is then clustered
    with spherical k-means in its own task, on a sample of at most ``sample_rows`` distinct texts
    and ``sample_chars`` code points. Raises ``ValueError`` if there are more than ``MAX_CENTROIDS``
    centroids (256 KiB each). Empty input produces a model with no languages.
    """
    labelled = examples.select(F.col("lang").alias("label"), sanitized_text()).dropna()
    idf = _compute_idf(labelled)
    fit_clusters = partial(
        _fit_spherical_kmeans,
        idf,
        centroids_per_language,
        arrow_schema(_CLUSTER_SCHEMA),
    )
    clusters = (
        bounded_sample(labelled, sample_rows, sample_chars)
        .repartition(examples.sparkSession.sparkContext.defaultParallelism, "label")
        .groupBy("label")
        .applyInArrow(lambda sample: fit_clusters(sample), _CLUSTER_SCHEMA)
        .orderBy("language", "share")
        .limit(MAX_CENTROIDS + 1)
        .toArrow()
    )
    if len(clusters) > MAX_CENTROIDS:
        raise ValueError("too many languages; lower centroids_per_language")
    languages = np.array(clusters["language"].to_pylist(), object)
    centroids = (
        clusters["centroid"].combine_chunks().flatten().to_numpy().reshape(-1, _BUCKETS)
    )
    radii = np.array(clusters["radius"].to_pylist())
    is_valid = ~_flag_mislabelled_clusters(
        languages, centroids, clusters["share"].to_numpy()
    )
    return LanguageModel(
        idf, list(languages[is_valid]), centroids[is_valid].T.copy(), radii[is_valid]
    )


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the ``nearest_language`` and its cosine ``similarity``, computed on the full ``text``.

    A text is ``rejected`` if it is much farther from the nearest centroid than that language's
    examples of similar length. ``language`` is "und" if rejected, otherwise the nearest language.

    All rows are preserved, and the result depends only on the text. If the text is null or has no
    letters, or the model has no languages, the row is rejected with nearest language "und" and
    similarity 0. Ties go to the language that sorts first.
    """
    output_ddl = "nearest_language string, similarity double, rejected boolean"
    language = F.when(F.col("rejected"), UNDETERMINED).otherwise(
        F.col("nearest_language")
    )
    return map_text_batches(docs, model.identify, output_ddl).withColumn(
        "language", language
    )


def _count_ngrams(texts: TextBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return text indices, hash buckets and n-gram counts, collapsing non-letters to one separator."""
    in_word = texts.kinds >= MARK
    selected = in_word | np.roll(in_word, 1)
    selected[texts.bounds[:-1]] = True
    selected = np.flatnonzero(selected)
    symbols = (texts.lowered * in_word).take(selected) + 1
    lengths = np.diff(np.searchsorted(selected, texts.bounds))
    text_keys = np.repeat(np.arange(texts.count, dtype=np.uint32) << _BITS, lengths)
    hashes = np.zeros(len(selected) + 1, np.uint32)
    keys = []
    for offset in range(_LONGEST_NGRAM):
        hashes = (hashes[:-1] + symbols[offset:]) * np.uint32(0x9E3779B1)
        within_text = text_keys[: len(hashes)] == text_keys[offset:]
        keys.append((text_keys[offset:] | hashes >> (32 - _BITS))[within_text])
    keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    return keys >> _BITS, (keys % _BUCKETS).astype(np.intp), counts


def _iter_tfidf_vectors(
    chunk: list[str], idf: np.ndarray
) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (row, letter count, buckets, unit-norm TF-IDF values) for each text with letters."""
    texts = TextBatch(chunk)
    letter_counts = texts.count_of(texts.kinds >= SMALL)
    text_indices, buckets, counts = _count_ngrams(texts)
    weights = (1 + np.log(counts, dtype=np.float32)) * idf[buckets]
    for row, (start, end) in enumerate(
        pairwise(np.searchsorted(text_indices, range(texts.count + 1)))
    ):
        if letter_counts[row]:
            values = weights[start:end]
            yield row, letter_counts[row], buckets[start:end], values / np.sqrt(
                values @ values
            )


def _compute_idf(examples: DataFrame) -> np.ndarray:
    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(_BUCKETS, np.int64)
        for batch in batches:
            for chunk in chunk_texts(batch["text"]):
                np.add.at(doc_freqs, _count_ngrams(TextBatch(chunk))[1], 1)
        buckets = np.flatnonzero(doc_freqs)
        yield pa.record_batch({"bucket": buckets, "documents": doc_freqs[buckets]})

    partial_counts = examples.select("text").mapInArrow(
        count_doc_freqs, "bucket long, documents long"
    )
    totals = (
        partial_counts.groupBy("bucket")
        .agg(F.sum("documents").alias("documents"))
        .toArrow()
    )
    doc_freqs = np.zeros(_BUCKETS)
    doc_freqs[totals["bucket"].to_numpy()] = totals["documents"].to_numpy()
    # Every text starts with a separator, so the maximum document frequency is the document count.
    return (1 + np.log((1 + doc_freqs.max()) / (1 + doc_freqs))).astype(np.float32)


def _fit_spherical_kmeans(
    idf: np.ndarray, count: int, schema: pa.Schema, sample: pa.Table
) -> pa.Table:
    """Fit spherical k-means with up to ``count`` clusters on one language's sample."""
    chunks = chunk_texts(sample.sort_by("text")["text"])
    vectors = [vector for chunk in chunks for vector in _iter_tfidf_vectors(chunk, idf)]
    if not vectors:
        return schema.empty_table()
    assignments = np.arange(len(vectors)) % count
    for _ in range(_CLUSTERING_PASSES):
        centroids = np.zeros((count, _BUCKETS), np.float32)
        for cluster, (*_, buckets, values) in zip(assignments, vectors, strict=True):
            centroids[cluster, buckets] += values
        centroids /= np.linalg.norm(centroids, axis=1, keepdims=True).clip(min=1e-9)
        cosines = np.array(
            [centroids.take(buckets, 1) @ values for *_, buckets, values in vectors]
        )
        assignments = cosines.argmax(axis=1)
    radius = _fit_radius(
        np.array([num_letters for _, num_letters, *_ in vectors]), cosines.max(axis=1)
    )
    language = sample["label"][0].as_py()
    shares = np.bincount(assignments) / len(vectors)
    clusters = [
        {
            "language": language,
            "share": share,
            "centroid": centroids[cluster],
            "radius": radius,
        }
        for cluster, share in enumerate(shares)
        if share
    ]
    return pa.Table.from_pylist(clusters, schema)


def _distance_log_odds(cosines: np.ndarray) -> np.ndarray:
    """Convert cosine similarities to the log-odds of the cosine distance."""
    return np.log(1 / np.clip(cosines, 1e-6, 0.99) - 1)


def _fit_radius(letter_counts: np.ndarray, cosines: np.ndarray) -> list[float]:
    """Regress distance log-odds on log length, shifted up to cover 99% of examples with a margin."""
    design = np.vander(np.log(letter_counts), 2, increasing=True)
    log_odds = _distance_log_odds(cosines)
    coeffs = np.linalg.lstsq(design, log_odds)[0]
    coeffs[0] += np.clip(np.quantile(log_odds - design @ coeffs, 0.99), 1.0, 2.0)
    return [*coeffs, np.median(design @ coeffs)]


def _flag_mislabelled_clusters(
    languages: np.ndarray, centroids: np.ndarray, shares: np.ndarray
) -> np.ndarray:
    """Flag clusters that hold a small share of their language and are closer to another language.

    Such clusters come from label noise and would misclassify texts of their true language.
    """
    if not len(languages):
        return np.zeros(0, bool)
    classes = np.unique(languages)
    means = ((classes[:, None] == languages) * shares).astype(np.float32) @ centroids
    nearest = (centroids @ means.T / np.linalg.norm(means, axis=1)).argmax(axis=1)
    is_largest = shares == ((languages[:, None] == languages) * shares).max(axis=1)
    return (classes[nearest] != languages) & (shares < 0.25) & ~is_largest
