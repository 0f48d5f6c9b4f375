"""Chat template formatting and BPE tokenization."""

import re
from base64 import b64decode
from html import escape
from pathlib import Path

import tiktoken

# A turn consists of <turn ROLE>, a newline, the text, and the end tag below. &, < and > are escaped
# as entities in both role and text, so content cannot inject turn tags.
TURN_END_TAG = "</turn>\n"
_TURN_PATTERN = re.compile(r"<turn ([^<>]*)>\n([^<>]*)</turn>\n")

# Pre-tokenization regex used by the public 50k-token byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CHUNK_CHARS = 2**15


def opening(role: str) -> str:
    """Return the opening tag of a turn for the given role."""
    return f"<turn {escape_text(role)}>\n"


def escape_text(text: str) -> str:
    """Escape the characters reserved by the chat template."""
    return escape(text, quote=False)


def unescape_text(text: str) -> str:
    """Restore the characters escaped by ``escape_text``."""
    return text.replace("&lt;", "<").replace("&gt;", ">").replace("&amp;", "&")


def parse_turns(conversation: str) -> list[tuple[str, str]]:
    """Parse a formatted conversation into (role, text) pairs."""
    return [
        (unescape_text(role), unescape_text(text))
        for role, text in _TURN_PATTERN.findall(conversation)
    ]


class Tokenizer:
    """Lossless byte-level BPE tokenizer.

    ``rank_file`` is read on the driver and its contents are serialized with the job. Each line
    holds a base64-encoded token and its rank. Without a rank file, each byte is its own token.
    """

    def __init__(
        self, rank_file: str | Path | None = None, pattern: str = SPLIT_PATTERN
    ):
        self._lines = Path(rank_file).read_bytes() if rank_file else b""
        self._pattern, self._encoding = pattern, None

    def __getstate__(self) -> dict:
        return vars(self) | {"_encoding": None}

    def encode(self, text: str) -> list[int]:
        """Encode the full text as token ids, chunking it to bound the length of any one word."""
        encode = self._loaded().encode_ordinary
        tokens = []
        for start in range(0, len(text), _CHUNK_CHARS):
            tokens += encode(text[start : start + _CHUNK_CHARS])
        return tokens

    def decode(self, tokens: list[int]) -> str:
        """Decode token ids into text."""
        return self._loaded().decode(tokens, errors="strict")

    def _loaded(self) -> tiktoken.Encoding:
        if self._encoding is None:
            entries = map(bytes.split, self._lines.splitlines())
            ranks = {b64decode(token): int(rank) for token, rank in entries}
            ranks = ranks or {bytes([byte]): byte for byte in range(256)}
            self._encoding = tiktoken.Encoding(
                "chat", pat_str=self._pattern, mergeable_ranks=ranks, special_tokens={}
            )
        return self._encoding
