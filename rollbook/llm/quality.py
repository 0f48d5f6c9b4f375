"""A weakly supervised quality classifier that needs no labelled data.

Overlapping heuristics vote on each document. Expectation-maximisation (Dawid and Skene, 1979)
estimates their reliability from their agreement. The posterior labels then train a linear
classifier over hashed words and word shapes, which generalises beyond the heuristics.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from math import inf

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.llm.descent import Adam, sigmoid
from rollbook.llm.frames import bounded_sample, sanitized_text, map_text_batches
from rollbook.llm.text import (
    CAPITAL,
    DIGIT,
    SYMBOL,
    TextBatch,
    WordBatch,
    hash_features,
    chunk_texts,
    mix64,
)

BAD, ABSTAIN, GOOD = range(3)
MAX_LABELLERS = 12

_HASH_BITS = 18
_EM_PASSES = 200
_DESCENT_STEPS = 120
_PENALTY = 1e-6
_SENTENCE_ENDS = [ord(char) for char in ".!?。！？"]


@dataclass(frozen=True)
class Labeller:
    """A labelling function that votes GOOD for a measure in ``good``, BAD outside ``tolerated``."""

    name: str
    measure: Callable[[WordBatch], np.ndarray]
    good: tuple[float, float]
    tolerated: tuple[float, float]

    def votes(self, words: WordBatch) -> np.ndarray:
        """Return BAD, ABSTAIN or GOOD for each text."""
        value = self.measure(words)
        in_range = [
            (low <= value) & (value <= high)
            for low, high in (self.good, self.tolerated)
        ]
        return np.select(in_range, [GOOD, ABSTAIN], BAD)


def _mean(
    word_metric: Callable[[WordBatch], np.ndarray],
) -> Callable[[WordBatch], np.ndarray]:
    return lambda words: words.sum_of(word_metric(words)) / words.counts.clip(min=1)


def _symbols_per_word(words: WordBatch) -> np.ndarray:
    return words.texts.count_of(words.texts.kinds == SYMBOL) / words.counts.clip(min=1)


def _distinct_pairs_per_word(words: WordBatch) -> np.ndarray:
    bigram_keys = np.sort(
        words.owners << 40 | ((3 * words.hashes + words.before()) >> 24).view(np.int64)
    )
    return words.sum_of(np.diff(bigram_keys, prepend=-1) != 0) / words.counts.clip(
        min=1
    )


def _is_plainly_spaced(words: WordBatch) -> np.ndarray:
    return words.is_first | (words.starts - np.roll(words.ends, 1) <= 1)


def _ends_sentence(words: WordBatch) -> np.ndarray:
    return np.isin(words.texts.points[words.ends], _SENTENCE_ENDS)


def _ends_in(char_class: int) -> Callable[[WordBatch], np.ndarray]:
    return lambda words: words.texts.kinds[words.ends - 1] == char_class


LABELLERS = (
    Labeller("length", lambda words: words.counts, (50, inf), (10, inf)),
    Labeller("symbols", _symbols_per_word, (0, 0.4), (0, 0.7)),
    Labeller("capitals", _mean(_ends_in(CAPITAL)), (0, 0.15), (0, 0.4)),
    Labeller("numbers", _mean(_ends_in(DIGIT)), (0, 0.15), (0, 0.4)),
    Labeller(
        "short_words", _mean(lambda w: w.ends - w.starts <= 3), (0.2, 0.7), (0.1, 1)
    ),
    Labeller("plain_spacing", _mean(_is_plainly_spaced), (0.7, 1), (0.5, 1)),
    Labeller("sentence_ends", _mean(_ends_sentence), (0.02, 0.2), (0.005, 0.5)),
    Labeller("stutter", _mean(lambda w: w.hashes == w.before()), (0, 0.05), (0, 0.2)),
    Labeller("variety", _distinct_pairs_per_word, (0.6, 1), (0.35, 1)),
)


@dataclass
class LabelModel:
    """A Dawid-Skene model. ``likelihoods[labeller, vote]`` is [P(vote | bad), P(vote | good)]."""

    labellers: Sequence[Labeller]
    good_share: float
    likelihoods: np.ndarray

    def posteriors(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that each text is good, given one row of votes per labeller."""
        log_ratios = np.log(self.likelihoods[..., 1] / self.likelihoods[..., 0])
        prior_log_odds = np.log(self.good_share / (1 - self.good_share))
        return sigmoid(
            prior_log_odds + np.take_along_axis(log_ratios, votes, axis=1).sum(axis=0)
        )

    def accuracies(self) -> dict[str, float]:
        """Return each labeller's estimated accuracy, excluding abstentions."""
        joint = self.likelihoods[:, [BAD, GOOD]] * [
            1 - self.good_share,
            self.good_share,
        ]
        accuracy = np.trace(joint, axis1=1, axis2=2) / joint.sum(axis=(1, 2))
        return {
            labeller.name: float(a)
            for labeller, a in zip(self.labellers, accuracy, strict=True)
        }


@dataclass
class QualityModel:
    """A label model and the hashed-feature ``weights`` trained on its posterior labels."""

    labels: LabelModel
    weights: np.ndarray

    def score(self, texts: list[str]) -> dict[str, np.ndarray]:
        """Return the classifier's and the label model's probabilities that each text is good."""
        words = WordBatch(TextBatch(texts))
        text_indices, buckets, values = _extract_features(words)
        quality = sigmoid(np.bincount(text_indices, self.weights[buckets] * values))
        weak_label = self.labels.posteriors(
            _apply_labellers(words, self.labels.labellers)
        )
        return {"quality": quality * (words.counts > 0), "weak_label": weak_label}


def fit_label_model(
    docs: DataFrame, labellers: Sequence[Labeller] = LABELLERS
) -> LabelModel:
    """Estimate the labellers' accuracies from their votes on every ``text``.

    Spark counts the vote patterns, of which there are at most 3 ** ``MAX_LABELLERS`` regardless of
    corpus size. These counts are sufficient statistics for the estimate.
    """
    if len(labellers) > MAX_LABELLERS:
        raise ValueError(f"at most {MAX_LABELLERS} labellers can be combined")
    patterns_df = map_text_batches(
        docs, partial(_encode_vote_patterns, labellers=labellers), "pattern long"
    )
    pattern_counts = patterns_df.groupBy("pattern").count().toArrow().sort_by("pattern")
    votes = np.stack(
        np.unravel_index(pattern_counts["pattern"].to_numpy(), [3] * len(labellers))
    )
    return estimate_labellers(labellers, votes, pattern_counts["count"].to_numpy())


def estimate_labellers(
    labellers: Sequence[Labeller], votes: np.ndarray, counts: np.ndarray
) -> LabelModel:
    """Run expectation-maximisation on the columns of ``votes``, weighted by their text ``counts``."""
    # A bad text tends to fail one check at a time, so initially a few BAD votes outweigh GOOD ones.
    p_good = 0.4 ** (votes == BAD).sum(axis=0)
    # Vote pseudocounts for bad and good texts encode the prior that labellers are better than random.
    pseudocounts = np.array([[1.0, 0.1], [0.5, 0.5], [0.5, 1.4]])
    for _ in range(_EM_PASSES):
        class_counts = counts * np.stack([1 - p_good, p_good])
        vote_counts = (
            np.stack([(votes == vote) @ class_counts.T for vote in range(3)], axis=1)
            + pseudocounts
        )
        good_prior = (class_counts[1].sum() + 1) / (counts.sum() + 2)
        model = LabelModel(
            labellers, good_prior, vote_counts / vote_counts.sum(axis=1, keepdims=True)
        )
        p_good = model.posteriors(votes)
    return model


def fit_quality(
    docs: DataFrame,
    labellers: Sequence[Labeller] = LABELLERS,
    sample_rows: int = 2000,
    sample_chars: int = 2**22,
) -> QualityModel:
    """Fit the label model on all documents, then the classifier on a sample's posterior labels.

    The sample has at most ``sample_rows`` distinct texts and ``sample_chars`` code points.
    If ``docs`` is empty, the classifier predicts 0.5 for every text with at least one word.
    """
    label_model = fit_label_model(docs, labellers)
    examples = docs.select(F.lit(0).alias("label"), sanitized_text())
    sample = (
        bounded_sample(examples, sample_rows, sample_chars).toArrow().sort_by("text")
    )
    entries, targets = [], []
    for chunk in chunk_texts(sample["text"]):
        words = WordBatch(TextBatch(chunk))
        text_indices, buckets, values = _extract_features(words)
        keys, inverse = np.unique(
            (text_indices + len(targets)) << _HASH_BITS | buckets, return_inverse=True
        )
        entries.append(
            (keys >> _HASH_BITS, keys % 2**_HASH_BITS, np.bincount(inverse, values))
        )
        targets.extend(label_model.posteriors(_apply_labellers(words, labellers)))
    weights = np.zeros(2**_HASH_BITS, np.float32)
    if targets:
        text_indices, buckets, values = map(np.concatenate, zip(*entries, strict=True))
        active_buckets, columns = np.unique(buckets, return_inverse=True)
        weights[active_buckets] = _fit_logistic_regression(
            text_indices, columns, values, np.array(targets)
        )
    return QualityModel(label_model, weights)


def with_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``quality``, the classifier's probability that the full ``text`` is good prose.

    Also adds ``weak_label``, the same probability based only on the labellers' votes. All rows are
    preserved. Scores depend only on the text, so duplicates get the same score. A text that is null
    or has no words gets quality 0.
    """
    return map_text_batches(docs, model.score, "quality double, weak_label double")


def _apply_labellers(words: WordBatch, labellers: Sequence[Labeller]) -> np.ndarray:
    return np.stack([labeller.votes(words) for labeller in labellers])


def _encode_vote_patterns(
    texts: list[str], labellers: Sequence[Labeller]
) -> dict[str, np.ndarray]:
    votes = _apply_labellers(WordBatch(TextBatch(texts)), labellers)
    return {"pattern": np.ravel_multi_index(votes, [3] * len(labellers))}


def _extract_features(words: WordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return text indices, hash buckets and values for word, shape, bias and length features."""
    char_classes = words.texts.kinds
    code_points = words.texts.points
    shapes = (words.ends - words.starts).clip(max=12) // 4 * 2 + (
        words.hashes == words.before()
    )
    shapes = (shapes * 8 + char_classes[words.starts]) * 8 + char_classes[
        words.ends - 1
    ]
    text_ends = words.texts.bounds[words.owners + 1] - 1
    for next_positions in (words.ends, np.minimum(words.ends + 1, text_ends)):
        shapes = shapes << 21 | code_points[next_positions] * (
            char_classes[next_positions] < DIGIT
        )
    word_buckets = hash_features(
        [words.hashes, mix64(shapes.view(np.uint64))], _HASH_BITS
    )
    log_lengths = np.log2(words.counts + 2).astype(np.uint64)
    text_buckets = hash_features(
        [mix64(~log_lengths), np.ones_like(log_lengths)], _HASH_BITS
    )
    text_indices = np.arange(len(log_lengths))
    word_weights = 1 / words.counts[words.owners]
    return (
        np.concatenate([words.owners, words.owners, text_indices, text_indices]),
        np.concatenate([*word_buckets, *text_buckets]),
        np.concatenate(
            [word_weights / 4, word_weights, np.full(2 * len(log_lengths), 0.1)]
        ),
    )


def _fit_logistic_regression(
    rows: np.ndarray, columns: np.ndarray, values: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Fit logistic regression weights to a sparse matrix and soft targets, with a small L2 penalty."""
    weights = np.zeros(columns.max() + 1)
    optimizer = Adam(weights, rate=0.5)
    for _ in range(_DESCENT_STEPS):
        errors = (
            sigmoid(np.bincount(rows, weights[columns] * values)) - targets
        ) / len(targets)
        optimizer.step(np.bincount(columns, errors[rows] * values) + _PENALTY * weights)
    return weights
