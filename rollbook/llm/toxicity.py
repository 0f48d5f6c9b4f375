"""Document toxicity scoring and toxic span detection.

A conditional random field estimates the probability that each word is in a toxic span. The
document score is a logistic function of the peak sliding-window sums of these probabilities.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.llm.crf import PREFIX_LENGTHS, Tagger, fit_tagger
from rollbook.llm.descent import Adam, sigmoid
from rollbook.llm.frames import (
    bounded_sample,
    broadcast_if_small,
    sanitized_text,
    map_text_batches,
)
from rollbook.llm.text import TextBatch, WordBatch, chunk_texts

_SPANS_SCHEMA = "array<struct<start int, end int>>"
# Window sizes in words. Marginals are summed per window so that surrounding clean text, however
# long, cannot dilute a toxic passage.
_WINDOW_SIZES = (64, 256)
# Minimum toxic-to-clean frequency ratio and G-test statistic for a stem to be considered toxic.
_CUE_RATIO, _CUE_EVIDENCE = 8, 20
_CALIBRATION_STEPS = 1500
_CALIBRATION_PENALTY = 0.02


@dataclass
class ToxicityModel:
    """A CRF tagger and the logistic ``calibration`` that maps its summed marginals to a score."""

    tagger: Tagger
    calibration: np.ndarray

    def score(self, texts: list[str]) -> dict[str, np.ndarray | pa.Array]:
        """Return the toxicity score and toxic spans of each text."""
        words = WordBatch(TextBatch(texts))
        marginals = self.tagger.marginals(words)
        toxicity = sigmoid(
            self.calibration @ _compute_window_features(words, marginals)
        )
        return {
            "toxicity": toxicity * (words.counts > 0),
            "toxic_spans": _extract_spans(words, marginals),
        }


def sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, rows_per_label: int = 8000
) -> DataFrame:
    """Sample about ``rows_per_label`` ids per label and return their ``text`` and ``toxic``.

    Labels are downsampled before the join, so the corpus is scanned but not shuffled. Null ids
    and labels are ignored, and an id is toxic if any of its labels is toxic.
    """
    doc_labels = labels.groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("boolean")).alias("toxic")
    )
    label_counts = F.broadcast(doc_labels.dropna().groupBy("toxic").count())
    is_sampled = F.pmod(F.xxhash64("doc_id"), F.col("count")) < rows_per_label
    sampled_labels = (
        doc_labels.join(label_counts, "toxic")
        .filter(is_sampled)
        .select("doc_id", "toxic")
    )
    return docs.select("doc_id", "text").join(
        broadcast_if_small(sampled_labels, row_bytes=32), "doc_id"
    )


def fit_toxicity(
    examples: DataFrame,
    spans: str | None = None,
    sample_rows: int = 2000,
    sample_chars: int = 3_000_000,
) -> ToxicityModel:
    """Fit a model on examples with a ``text`` column and a boolean or 0/1 ``toxic`` column.

    The model is fitted on at most ``sample_rows`` distinct texts and ``sample_chars`` code points
    per label. ``spans`` may name a column with the ``start`` and ``end`` of each toxic span.
    Without it, words in toxic texts are tagged if their stems are far more frequent there than in
    clean texts. Rows with a null label are ignored; a model fitted on no toxic text flags nothing.
    """
    spans_col = F.col(spans) if spans else F.lit(None).cast(_SPANS_SCHEMA)
    labelled = examples.select(
        F.col("toxic").cast("boolean").alias("label"),
        sanitized_text(),
        spans_col.alias("spans"),
    )
    sample = bounded_sample(labelled, sample_rows, sample_chars)
    sample = sample.withColumn("order", F.hash("text")).toArrow().sort_by("order")
    if not len(sample):
        return ToxicityModel(
            fit_tagger([]), _calibrate(np.zeros((len(_WINDOW_SIZES) + 1, 0)), [])
        )
    if not spans:
        sample = sample.filter(_is_first_occurrence(sample))
    tags = _tag_words_from_spans(sample) if spans else _tag_words_from_stems(sample)
    tagger = fit_tagger(zip(_iter_word_batches(sample), tags, strict=True))
    features = [
        _compute_window_features(words, tagger.marginals(words))
        for words in _iter_word_batches(sample)
    ]
    return ToxicityModel(
        tagger, _calibrate(np.hstack(features), sample["label"].to_numpy())
    )


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``toxicity``, from 0 to 1, and ``toxic_spans``, computed over the full ``text``.

    A span is a sequence of words that each have a toxic probability above 0.5. It has a ``start``
    and an exclusive ``end`` in code points, and the maximum ``probability`` among its words.

    All rows are preserved. Scores depend only on the text, so duplicates get the same score. A
    null text or one with no words has toxicity 0 and no spans. No shuffle is required.
    """
    output_schema = "toxicity double, toxic_spans array<struct<start long, end long, probability double>>"
    return map_text_batches(docs, model.score, output_schema)


def _iter_word_batches(sample: pa.Table) -> Iterator[WordBatch]:
    return (WordBatch(TextBatch(chunk)) for chunk in chunk_texts(sample["text"]))


def _tag_words_from_spans(sample: pa.Table) -> Iterator[np.ndarray]:
    """Yield one mask per chunk, marking the words that overlap an annotated span."""
    spans_per_text = iter(sample["spans"].to_pylist())
    for words in _iter_word_batches(sample):
        tags = np.zeros(len(words.hashes), bool)
        word_idx = np.arange(len(words.hashes))
        starts, ends = words.offsets(word_idx, word_idx)
        for text_slice in map(slice, words.bounds[:-1], words.bounds[1:]):
            for span in next(spans_per_text) or ():
                tags[text_slice] |= (starts[text_slice] < span["end"]) & (
                    ends[text_slice] > span["start"]
                )
        yield tags


def _is_first_occurrence(sample: pa.Table) -> np.ndarray:
    """Return a mask of the texts that are not near duplicates of an earlier text.

    Without deduplication, every word of a repeated toxic text would look like a toxic stem.
    """
    chunks = [
        (w.counts, 9 * w.before() + 3 * w.hashes + w.after())
        for w in _iter_word_batches(sample)
    ]
    word_counts, trigrams = map(np.concatenate, zip(*chunks, strict=True))
    text_ids = np.repeat(np.arange(len(sample)), word_counts)
    labelled_trigrams = trigrams + sample["label"].to_numpy()[text_ids]
    _, first_idx, inverse_idx = np.unique(
        labelled_trigrams, return_index=True, return_inverse=True
    )
    pairs, overlap_counts = np.unique(
        text_ids * len(sample) + text_ids[first_idx][inverse_idx], return_counts=True
    )
    current_ids, earlier_ids = np.divmod(pairs, len(sample))
    duplicate_ids = current_ids[
        (earlier_ids != current_ids) & (overlap_counts > word_counts[current_ids] / 2)
    ]
    return ~np.isin(np.arange(len(sample)), duplicate_ids)


def _tag_words_from_stems(sample: pa.Table) -> list[np.ndarray]:
    """Return one mask per chunk, marking the words in toxic texts that have a toxic stem.

    Longer stems are processed first, so one toxic word does not flag all words with its prefix.
    """
    word_counts, stems = [], []
    for words in _iter_word_batches(sample):
        word_counts.append(words.counts)
        hashes = np.stack(
            [words.hashes, *map(words.prefixes, reversed(PREFIX_LENGTHS))]
        )
        stems.append(hashes.astype(np.uint32))
    is_toxic = sample["label"].to_numpy()
    text_ids = np.repeat(np.arange(len(sample)), np.concatenate(word_counts))
    tags = np.zeros(len(text_ids), bool)
    for stem_hashes in map(np.concatenate, zip(*stems, strict=True)):
        tags |= np.isin(
            stem_hashes,
            _find_toxic_stems(stem_hashes[~tags], text_ids[~tags], is_toxic),
        )
    return np.split(
        tags & is_toxic[text_ids],
        np.cumsum([counts.sum() for counts in word_counts])[:-1],
    )


def _find_toxic_stems(
    stems: np.ndarray, text_ids: np.ndarray, is_toxic: np.ndarray
) -> np.ndarray:
    """Return the stems overrepresented in toxic texts. Counts are capped at three per text."""
    toxic_fraction = (is_toxic[text_ids].sum() + 1) / (len(text_ids) + 2)
    keys, counts = np.unique(
        stems.astype(np.int64) << 31 | text_ids, return_counts=True
    )
    unique_stems, starts = np.unique(keys >> 31, return_index=True)
    in_toxic_text, counts = is_toxic[keys % 2**31], counts.clip(max=3)
    toxic_counts, clean_counts = (
        np.add.reduceat(counts * mask, starts)
        for mask in (in_toxic_text, ~in_toxic_text)
    )
    g_statistic = 2 * sum(
        observed
        * np.log(observed.clip(min=1) / ((toxic_counts + clean_counts) * fraction))
        for observed, fraction in (
            (toxic_counts, toxic_fraction),
            (clean_counts, 1 - toxic_fraction),
        )
    )
    is_overrepresented = toxic_counts / toxic_fraction >= _CUE_RATIO * clean_counts / (
        1 - toxic_fraction
    )
    return unique_stems[is_overrepresented & (g_statistic >= _CUE_EVIDENCE)]


def _compute_window_features(words: WordBatch, marginals: np.ndarray) -> np.ndarray:
    """Return a bias row and, per window size, log1p of each text's peak sum of marginals."""
    max_sums = np.zeros((len(_WINDOW_SIZES), words.texts.count))
    prefix_sums = np.append(0, np.cumsum(marginals))
    ends = np.arange(1, len(marginals) + 1)
    has_words = words.counts > 0
    text_starts = words.bounds[words.owners]
    for row, window_size in enumerate(_WINDOW_SIZES):
        window_sums = (
            prefix_sums[1:] - prefix_sums[np.maximum(ends - window_size, text_starts)]
        )
        max_sums[row, has_words] = np.maximum.reduceat(
            window_sums, words.bounds[:-1][has_words]
        )
    # Round away the floating-point error that earlier texts introduce into the prefix sums.
    return np.vstack([np.ones(words.texts.count), np.log1p(max_sums.round(6))])


def _calibrate(features: np.ndarray, is_toxic: np.ndarray) -> np.ndarray:
    """Fit a logistic regression constrained so that more toxic words never lower the score."""
    weights = np.zeros(len(features))
    optimizer = Adam(weights, rate=0.05)
    for _ in range(_CALIBRATION_STEPS):
        errors = sigmoid(weights @ features) - is_toxic
        optimizer.step(features @ errors + _CALIBRATION_PENALTY * weights)
        weights[1:] = weights[1:].clip(min=0)
    return weights


def _extract_spans(words: WordBatch, marginals: np.ndarray) -> pa.Array:
    is_toxic = marginals > 0.5
    continues_span = is_toxic & np.roll(is_toxic, 1) & ~words.is_first
    first_idx = np.flatnonzero(is_toxic & ~continues_span)
    last_idx = np.flatnonzero(is_toxic & ~np.roll(continues_span, -1))
    fields = [
        *words.offsets(first_idx, last_idx),
        np.maximum.reduceat(marginals, first_idx),
    ]
    spans = pa.StructArray.from_arrays(fields, ["start", "end", "probability"])
    return pa.ListArray.from_arrays(np.searchsorted(first_idx, words.bounds), spans)
