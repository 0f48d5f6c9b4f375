"""Pack conversations into prefix trees to deduplicate shared leading turns for training."""

from collections.abc import Callable, Collection, Iterable, Iterator
from functools import partial
from hashlib import sha256
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.llm.chat_template import (
    TURN_END_TAG,
    Tokenizer,
    escape_text,
    opening,
    parse_turns,
    unescape_text,
)
from rollbook.llm.frames import arrow_schema, broadcast_if_small, sanitized_text
from rollbook.operators.ordered import with_preceding_count
from rollbook.sources.scratch import materialize

SEQUENCE_SCHEMA = """
    token_ids array<int>, position_ids array<int>, loss_mask array<boolean>,
    nodes array<struct<
        start int, end int, shared_by int, ancestors array<struct<start int, end int>>
    >>,
    conversations array<struct<conv_id long, part long, last_node int>>
"""
_DECODED_SCHEMA = """
    conv_id long, part long, formatted string, loss_text string,
    turns array<struct<role string, text string>>
"""
_DIGEST_SCHEMA = """
    conv_id long, n_turns long, turns_sha256 string,
    loss_chars long, loss_sha256 string, formatted_chars long
"""

_CONVERSATIONS_PER_SEQUENCE = 4096
# Trees with more than this factor times max_tokens bytes of text are split across tasks.
_LARGE_TREE_FACTOR = 16
_ROWS_PER_BATCH = 256


def pack_conversations(
    turns: DataFrame,
    tokenizer: Tokenizer,
    max_tokens: int = 8192,
    max_turns: int = 1024,
    trained_roles: Collection[str] = ("assistant",),
) -> DataFrame:
    """Pack rows of ``conv_id``, ``turn``, ``role`` and ``text`` into training sequences.

    The output follows ``SEQUENCE_SCHEMA``. Conversations with a common prefix of turns form a tree,
    whose turns are written once each in depth-first order. ``position_ids`` are relative to the
    conversation, not the sequence. ``loss_mask`` covers the text of ``trained_roles``. Each entry
    in ``nodes`` is one turn: its tokens attend to earlier tokens in the turn and to the intervals
    in ``ancestors``, and their loss represents ``shared_by`` conversations. ``conversations``
    records the last node of each conversation.

    A tree exceeding ``max_tokens`` overflows into further sequences, which repeat the prefixes they
    need. Nothing is truncated: a single conversation may exceed ``max_tokens``, and one with more
    than ``max_turns`` rows is split into chunks numbered by ``part``, which is null if unsplit.
    Large trees and long conversations are range-partitioned across tasks.

    A null role or text is treated as empty. Rows are ordered by turn (nulls last), then by role and
    text, and duplicate rows count as separate turns. Rows with a null ID form one conversation.
    Other columns are ignored, and empty input produces empty output.
    """
    path = F.transform("turns", lambda turn: F.xxhash64(turn))
    text_bytes = F.aggregate(
        "turns",
        F.lit(0).cast("long"),
        lambda acc, turn: acc + F.octet_length(turn.text) + 16,
    )
    tree_columns = {
        "tree": F.xxhash64(F.col("turns")[0]),
        "path": path,
        "size": text_bytes,
    }
    conversations = materialize(
        _group_turns(turns, max_turns).withColumns(tree_columns)
    )
    large_trees = (
        conversations.groupBy("tree")
        .agg((F.sum("size") > _LARGE_TREE_FACTOR * max_tokens).alias("is_large"))
        .filter("is_large")
    )
    split_key = F.when(F.col("is_large"), F.struct("path", "conv_id", "part"))
    sorted_df = (
        conversations.join(
            broadcast_if_small(large_trees, row_bytes=32), "tree", "left"
        )
        .repartitionByRange("tree", split_key)
        .sortWithinPartitions("tree", "path", "conv_id", "part")
        .select("conv_id", "part", "turns.role", "turns.text")
    )
    encode = partial(_encode_turn, tokenizer, trained_roles)
    return _map_rows(
        sorted_df,
        partial(_pack_sequences, encode=encode, max_tokens=max_tokens),
        SEQUENCE_SCHEMA,
    )


def decode_sequences(sequences: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode each conversation part using only the tokens that its last turn attends to.

    Returns ``conv_id``, ``part``, the ``formatted`` text, the ``turns`` parsed from it, and the
    unescaped ``loss_text`` selected by the loss mask.
    """
    return _map_rows(
        sequences, partial(_unpack_sequences, tokenizer=tokenizer), _DECODED_SCHEMA
    )


def compute_conversation_digests(decoded: DataFrame) -> DataFrame:
    """Summarize ``decode_sequences`` output per conversation for comparison with the source.

    ``turns_sha256`` hashes the role and text of each turn, each followed by a line feed, and
    ``loss_sha256`` hashes the text selected by the loss mask. Lengths are in code points. Only the
    parts of split conversations are shuffled, so that they can be hashed incrementally.
    """
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    transcript = F.array_join(lines, "")
    is_unsplit = F.col("part").isNull()
    digests = materialize(
        decoded.select(
            "conv_id",
            F.size("turns").cast("long").alias("n_turns"),
            F.sha2(transcript, 256).alias("turns_sha256"),
            F.length("loss_text").cast("long").alias("loss_chars"),
            F.sha2("loss_text", 256).alias("loss_sha256"),
            F.length("formatted").cast("long").alias("formatted_chars"),
            "part",
            F.when(~is_unsplit, F.array(transcript, "loss_text")).alias("texts"),
        )
    )
    parts = (
        digests.filter(~is_unsplit)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    return (
        digests.filter(is_unsplit)
        .drop("part", "texts")
        .union(_map_rows(parts, _digest_conversations, _DIGEST_SCHEMA))
    )


def _group_turns(turns: DataFrame, max_turns: int) -> DataFrame:
    """Group turns into rows of ``conv_id``, ``part`` and up to ``max_turns`` ordered ``turns``."""
    role = F.coalesce(F.make_valid_utf8("role"), F.lit("")).alias("role")
    message = F.struct(role, sanitized_text()).alias("said")
    keyed_turns = turns.select(
        F.struct(F.col("conv_id").cast("long").alias("conv_id")).alias("key"),
        F.struct(F.col("turn").isNull().alias("is_unnumbered"), "turn", message).alias(
            "row"
        ),
    )
    oversized_keys = (
        keyed_turns.groupBy("key").count().filter(F.col("count") > max_turns)
    )
    oversized_keys = broadcast_if_small(oversized_keys, row_bytes=64)
    turns_with_part = keyed_turns.withColumn("part", F.lit(None).cast("long"))
    if not oversized_keys.isEmpty():
        numbered = with_preceding_count(
            keyed_turns.join(oversized_keys, "key", "left_semi"),
            ["key"],
            "row",
            "place",
        )
        chunked = numbered.select(
            "key", "row", F.floor(F.col("place") / max_turns).alias("part")
        )
        turns_with_part = turns_with_part.join(
            oversized_keys, "key", "left_anti"
        ).unionByName(chunked)
    sorted_turns = F.sort_array(F.collect_list("row"))["said"].alias("turns")
    return turns_with_part.groupBy(F.col("key.conv_id").alias("conv_id"), "part").agg(
        sorted_turns
    )


def _map_rows(
    df: DataFrame,
    transform: Callable[[Iterator[pa.RecordBatch]], Iterator[dict]],
    schema_ddl: str,
) -> DataFrame:
    schema = arrow_schema(schema_ddl)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = transform(batches)
        while batch_rows := list(islice(results, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(batch_rows, schema)

    return df.mapInArrow(map_batches, schema_ddl)


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            yield from batch.slice(start, _ROWS_PER_BATCH).to_pylist()


def _encode_turn(
    tokenizer: Tokenizer, trained_roles: Collection[str], turn: tuple[str, str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return a turn's token IDs and loss mask.

    The text is tokenized separately from its tags, so no token crosses its boundaries.
    """
    role, text = turn
    header, body, footer = map(
        tokenizer.encode, (opening(role), escape_text(text), TURN_END_TAG)
    )
    mask = np.zeros(len(header) + len(body) + len(footer), bool)
    mask[len(header) : len(header) + len(body)] = role in trained_roles
    return np.array(header + body + footer, np.int32), mask


class _PrefixTree:
    """Builder for one packed sequence. Conversations must be added in depth-first order."""

    def __init__(self):
        self.size, self.conversations = 0, []
        self._nodes, self._pieces = [], []
        self._last_turns, self._trail = [], []

    def shared_turns(self, turns: list[tuple[str, str]]) -> int:
        """Return the number of a conversation's leading turns that are already in the tree."""
        matches = [a == b for a, b in zip(turns, self._last_turns, strict=False)]
        return [*matches, False].index(False)

    def add(
        self, conv_id: int, part: int | None, turns: list, encoded_turns: list
    ) -> None:
        """Add a conversation. ``encoded_turns`` holds only the turns after the shared prefix."""
        self._last_turns, self._trail = (
            turns,
            self._trail[: len(turns) - len(encoded_turns)],
        )
        for tokens, mask in encoded_turns:
            ancestors = (
                _get_path_intervals(self._nodes[self._trail[-1]]) if self._trail else []
            )
            position = sum(end - start for start, end in ancestors)
            positions = np.arange(position, position + len(tokens), dtype=np.int32)
            start, self.size = self.size, self.size + len(tokens)
            self._trail.append(len(self._nodes))
            self._nodes.append(
                dict(start=start, end=self.size, shared_by=0, ancestors=ancestors)
            )
            self._pieces.append((tokens, positions, mask))
        for node_index in self._trail:
            self._nodes[node_index]["shared_by"] += 1
        self.conversations.append((conv_id, part, self._trail[-1]))

    def as_row(self) -> dict:
        """Return the packed sequence as a row matching ``SEQUENCE_SCHEMA``."""
        arrays = map(np.concatenate, zip(*self._pieces, strict=True))
        row = dict(zip(("token_ids", "position_ids", "loss_mask"), arrays, strict=True))
        return row | {"nodes": self._nodes, "conversations": self.conversations}


def _get_path_intervals(node: dict) -> list[tuple[int, int]]:
    """Return the token intervals of a node and its ancestors, merging adjacent intervals."""
    intervals = node["ancestors"]
    if intervals and intervals[-1][1] == node["start"]:
        return [*intervals[:-1], (intervals[-1][0], node["end"])]
    return [*intervals, (node["start"], node["end"])]


def _pack_sequences(
    batches: Iterator[pa.RecordBatch], encode: Callable, max_tokens: int
) -> Iterator[dict]:
    tree = _PrefixTree()
    for row in _rows(batches):
        turns = list(zip(row["role"], row["text"], strict=True))
        prefix_len = tree.shared_turns(turns)
        encoded_turns = [encode(turn) for turn in turns[prefix_len:]]
        overflows = (
            encoded_turns
            and tree.size + sum(len(tokens) for tokens, _ in encoded_turns) > max_tokens
        )
        is_full = overflows or len(tree.conversations) == _CONVERSATIONS_PER_SEQUENCE
        if tree.size and (is_full or not prefix_len):
            yield tree.as_row()
            tree, encoded_turns = _PrefixTree(), [
                *map(encode, turns[:prefix_len]),
                *encoded_turns,
            ]
        tree.add(row["conv_id"], row["part"], turns, encoded_turns)
    if tree.size:
        yield tree.as_row()


def _unpack_sequences(
    batches: Iterator[pa.RecordBatch], tokenizer: Tokenizer
) -> Iterator[dict]:
    for batch in batches:
        for row_index, tree in enumerate(
            _rows([batch.select(["nodes", "conversations"])])
        ):
            tokens = batch["token_ids"][row_index].values.to_numpy()
            mask = batch["loss_mask"][row_index].values.to_numpy(zero_copy_only=False)
            for conversation in tree["conversations"]:
                last_node = tree["nodes"][conversation["last_node"]]
                intervals = (
                    np.arange(i["start"], i["end"])
                    for i in (*last_node["ancestors"], last_node)
                )
                indices = np.concatenate(list(intervals))
                formatted = tokenizer.decode(tokens[indices].tolist())
                loss_text = unescape_text(
                    tokenizer.decode(tokens[indices[mask[indices]]].tolist())
                )
                decoded = {
                    "formatted": formatted,
                    "loss_text": loss_text,
                    "turns": parse_turns(formatted),
                }
                yield conversation | decoded


def _digest_conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for conv_id, parts in groupby(_rows(batches), itemgetter("conv_id")):
        digests = {"turns_sha256": sha256(), "loss_sha256": sha256()}
        totals = dict.fromkeys(("n_turns", "loss_chars", "formatted_chars"), 0)
        for part in parts:
            for digest, text in zip(digests.values(), part["texts"], strict=True):
                digest.update(text.encode())
            totals = {name: total + part[name] for name, total in totals.items()}
        yield {
            "conv_id": conv_id,
            **totals,
            **{n: d.hexdigest() for n, d in digests.items()},
        }
