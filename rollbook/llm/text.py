"""Flat NumPy representations of text for vectorized processing of document batches."""

import unicodedata
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Character classes. Values >= DIGIT are word characters, and values >= SMALL are letters.
SPACE, SYMBOL, DIGIT, MARK, SMALL, CAPITAL, IDEOGRAPH = range(7)

# Keep each chunk of texts small enough for its arrays to fit in the CPU cache.
CHUNK_BYTES = 2**17
_BYTES_PER_TEXT = 16

_HASH_BASE = 0x9E3779B97F4A7C15


class TextBatch:
    """Texts concatenated into one code point array, each padded with a space on both sides.

    Text ``i`` and its padding span ``bounds[i]`` to ``bounds[i + 1]``. Null is treated as empty.
    """

    def __init__(self, texts: Sequence[str | None]):
        padded = [f" {text or ''} " for text in texts]
        self.count = len(padded)
        self.bounds = np.cumsum([0, *map(len, padded)])
        self.points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4").astype(
            np.intp
        )
        is_present = np.zeros(self.points.max(initial=0) + 1, bool)
        is_present[self.points] = True
        alphabet = [chr(code_point) for code_point in np.flatnonzero(is_present)]
        class_lookup = np.zeros(len(is_present), np.uint8)
        lowercase_lookup = np.zeros(len(is_present), np.uint32)
        class_lookup[is_present] = [
            _classify_character(character) for character in alphabet
        ]
        lowercase_lookup[is_present] = [
            ord(character.lower()[0]) for character in alphabet
        ]
        self.kinds, self.lowered = class_lookup.take(
            self.points
        ), lowercase_lookup.take(self.points)

    def count_of(self, mask: np.ndarray) -> np.ndarray:
        """Count the code points selected by ``mask`` in each text."""
        return np.add.reduceat(mask, self.bounds[:-1], dtype=np.int32)


class WordBatch:
    """Texts tokenized into words: runs of letters, marks and digits, or single ideographs.

    The words of text ``i`` span ``bounds[i]`` to ``bounds[i + 1]``. Hashes are case-insensitive
    and independent of both the word's position and the other texts in the batch.
    """

    def __init__(self, texts: TextBatch):
        is_word_char = texts.kinds >= DIGIT
        is_joinable = is_word_char & (texts.kinds != IDEOGRAPH)
        is_boundary = ~(is_joinable[:-1] & is_joinable[1:])
        self.texts = texts
        self.starts = np.flatnonzero(is_word_char[1:] & is_boundary) + 1
        self.ends = np.flatnonzero(is_word_char[:-1] & is_boundary) + 1
        self.bounds = np.searchsorted(self.starts, texts.bounds)
        self.counts = np.diff(self.bounds)
        self.owners = np.repeat(np.arange(texts.count), self.counts)
        self.is_first = np.diff(self.owners, prepend=-1) != 0

        # Prefix sums of a polynomial hash allow any substring to be hashed in constant time.
        self._powers = np.cumprod(np.full(len(is_word_char), _HASH_BASE, np.uint64))
        self._sums = np.cumsum(texts.lowered * self._powers)
        self._rewind = np.uint64(pow(_HASH_BASE, -len(is_word_char), 2**64))
        self.hashes = self._hashes(self.starts, self.ends)

    def prefixes(self, length: int) -> np.ndarray:
        """Hash the first ``length`` code points of each word, or the whole word if shorter."""
        return self._hashes(self.starts, np.minimum(self.starts + length, self.ends))

    def suffixes(self, length: int) -> np.ndarray:
        """Hash the last ``length`` code points of each word, or the whole word if shorter."""
        return self._hashes(np.maximum(self.ends - length, self.starts), self.ends)

    def before(self) -> np.ndarray:
        """Return the previous word's hash for each word, or 0 at the start of a text."""
        return np.where(self.is_first, 0, np.roll(self.hashes, 1))

    def after(self) -> np.ndarray:
        """Return the next word's hash for each word, or 0 at the end of a text."""
        return np.roll(np.where(self.is_first, 0, self.hashes), -1)

    def sum_of(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-word ``values`` within each text."""
        return np.bincount(self.owners, values, self.texts.count).astype(np.float64)

    def offsets(
        self, first_idx: np.ndarray, last_idx: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end code point offsets of word spans, relative to their text."""
        text_starts = self.texts.bounds[self.owners[first_idx]] + 1
        return self.starts[first_idx] - text_starts, self.ends[last_idx] - text_starts

    def _hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        range_sums = self._sums.take(ends - 1) - self._sums.take(starts - 1)
        return mix64(
            range_sums
            * self._powers.take(len(self._powers) - 1 - starts)
            * self._rewind
        )


def chunk_texts(texts: pa.Array | pa.ChunkedArray) -> Iterator[list]:
    """Split a column into consecutive chunks of about ``CHUNK_BYTES``, keeping each text whole."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy() + _BYTES_PER_TEXT
    starts = np.flatnonzero(np.diff(np.cumsum(sizes) // CHUNK_BYTES, prepend=-1))
    for start, length in zip(starts, np.diff(starts, append=len(texts)), strict=True):
        yield texts.slice(start, length).to_pylist()


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit values with the SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_features(features: Sequence[np.ndarray], bits: int) -> np.ndarray:
    """Hash features into a shared table of ``2 ** bits`` buckets, with one row per feature type."""
    multipliers = mix64(np.arange(1, len(features) + 1, dtype=np.uint64)) | 1
    buckets = np.stack(features)
    buckets *= multipliers[:, None]
    buckets >>= 64 - bits
    return buckets.view(np.int64)


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    if category == "Lo" and unicodedata.east_asian_width(character) == "W":
        return IDEOGRAPH
    if category == "Lu":
        return CAPITAL
    default_class = SPACE if character.isspace() else SYMBOL
    return {"L": SMALL, "M": MARK, "N": DIGIT}.get(category[0], default_class)
