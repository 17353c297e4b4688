"""Tokenize conversations into input ids and a loss mask for fine-tuning.

A turn consists of ``<|im_start|>role``, a newline, its text, ``<|im_end|>`` and a newline. It is
never built as a string: the role and the text are encoded separately, and the control tokens are
inserted as reserved ids. As a result, no token spans a mask boundary and no text can inject a
turn. Control tokens inside a text are also escaped, for tools that decode and re-encode.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Collection, Iterable, Iterator
from itertools import chain, groupby, islice
from operator import itemgetter
from pathlib import Path
from typing import NamedTuple
from urllib.parse import quote, unquote

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    floor,
    lit,
    shiftleft,
    spark_partition_id,
)
from pyspark.sql.types import ArrayType, StructType

from wattshed.llm.batches import Columns, map_batches, lengths_to_offsets
from wattshed.llm.frames import text_or_empty
from wattshed.operators.filters import union_all
from wattshed.operators.skew import find_hot_keys
from wattshed.schemas import BIGINT, BOOLEAN, INT, STRING, struct
from wattshed.sources.storage import materialize

END_OF_TEXT, TURN_START, TURN_END = CONTROLS = (
    "<|endoftext|>",
    "<|im_start|>",
    "<|im_end|>",
)

# Pre-tokenization regex used by GPT-2-style byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

TURNS_PER_SECTION = 1024
TOKENS_PER_PART = 2**18

_CONTROL_TOKEN_SUFFIXES = "|".join(re.escape(control[1:]) for control in CONTROLS)
_ESCAPE_PATTERN = re.compile(rf"<(?=\\*+(?:{_CONTROL_TOKEN_SUFFIXES}))")
_UNESCAPE_PATTERN = re.compile(rf"<\\(?=\\*+(?:{_CONTROL_TOKEN_SUFFIXES}))")

# The encoder's stack grows with the longest run of same-class characters, so long texts are encoded
# in chunks. Chunks end before a space to avoid splitting a token, unless none is within the limit.
_TEXT_CHUNK_PATTERN = re.compile(r".{1,20000}(?:\Z|(?<=\S)(?= ))|.{1,20000}", re.DOTALL)

_PART_KEY = ["conv_id", "section", "part"]
_ROWS_PER_BATCH = 64


def escape(text: str) -> str:
    """Insert a backslash after the ``<`` of each control token, including already escaped ones."""
    return _ESCAPE_PATTERN.sub(r"<\\", text)


def unescape(text: str) -> str:
    return _UNESCAPE_PATTERN.sub("<", text)


class Segment(NamedTuple):
    ids: list[int]
    trained: bool


class ChatTemplate:
    """Chat template using a byte-level BPE ranks file, with control token ids appended to it.

    The loss mask covers the texts of ``trained_roles``. With ``train_on_end`` it also covers their
    end-of-turn tokens, which teaches the model to stop.
    """

    def __init__(
        self,
        ranks_path: str | Path,
        trained_roles: Collection[str] = ("assistant",),
        train_on_end: bool = False,
    ):
        lines = Path(ranks_path).read_bytes().splitlines()
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, lines)
        }
        control_ids = {
            name: n for n, name in enumerate(CONTROLS, start=max(ranks.values()) + 1)
        }
        self.encoding = tiktoken.Encoding(
            "chat",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=control_ids,
        )
        self.start_id = control_ids[TURN_START]
        self.end_id = control_ids[TURN_END]
        self.trained_roles = frozenset(trained_roles)
        self.train_on_end = train_on_end

    def segments(self, role: str, text: str) -> list[Segment]:
        """Encode one turn. The role is percent-encoded to exclude newlines and control tokens."""
        is_trained = role in self.trained_roles
        return [
            Segment([self.start_id, *self._encode(f"{quote(role)}\n")], False),
            Segment(self._encode(escape(text)), is_trained),
            Segment([self.end_id], is_trained and self.train_on_end),
            Segment(self._encode("\n"), False),
        ]

    def turns(self, ids: np.ndarray) -> list[tuple[str, str]]:
        """Decode the role and text of each turn, using only control token ids as delimiters."""
        bounds = zip(
            np.flatnonzero(ids == self.start_id) + 1, np.flatnonzero(ids == self.end_id)
        )
        parts = [self.decode(ids[start:end]).split("\n", 1) for start, end in bounds]
        return [(unquote(role), unescape(text)) for role, text in parts]

    def trained_text(self, ids: np.ndarray, mask: np.ndarray) -> str:
        """Decode, unescape and concatenate the spans where the loss mask is true."""
        bounds = np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(
            -1, 2
        )
        return "".join(unescape(self.decode(ids[start:end])) for start, end in bounds)

    def decode(self, ids: np.ndarray) -> str:
        return self.encoding.decode(ids.tolist())

    def _encode(self, text: str) -> list[int]:
        return list(
            chain.from_iterable(
                map(self.encoding.encode_ordinary, _TEXT_CHUNK_PATTERN.findall(text))
            )
        )


def build_ids_and_mask(segments: list[Segment]) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the ids and build the loss mask from a prefix sum over trained segment bounds."""
    offsets = lengths_to_offsets([len(segment.ids) for segment in segments])
    trained_indices = np.flatnonzero([segment.trained for segment in segments])
    deltas = np.zeros(offsets[-1] + 1, np.int8)
    np.add.at(deltas, offsets[trained_indices], 1)
    np.add.at(deltas, offsets[trained_indices + 1], -1)
    ids = np.fromiter(
        chain.from_iterable(segment.ids for segment in segments), np.int32
    )
    return ids, np.cumsum(deltas[:-1]) > 0


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate,
    turns_per_section: int = TURNS_PER_SECTION,
    tokens_per_part: int = TOKENS_PER_PART,
) -> DataFrame:
    """Tokenize ``conv_id, turn, role, text`` into ``conv_id, section, part, input_ids, loss_mask``.

    A typical conversation produces one row. To bound task memory and avoid stragglers on very long
    conversations, every ``turns_per_section`` turn numbers form a section, within which a new part
    starts after the turn that reaches ``tokens_per_part``. If duplicate turn numbers make a section
    too large for one task, it is range-partitioned first, so its part numbers have gaps. No turn is
    truncated or dropped.

    Turns are ordered by number, role and text, and duplicate rows are kept. Turns without a number
    come last, in a null section. A null role or text is treated as an empty string, and rows with
    a null ``conv_id`` form one conversation. Other columns are ignored.
    """
    broadcast_template = turns.sparkSession.sparkContext.broadcast(template)

    def split_into_parts(section: Iterable[dict]) -> Iterator[list[Segment]]:
        segments, n_tokens = [], 0
        for row in section:
            if n_tokens >= tokens_per_part:
                yield segments
                segments, n_tokens = [], 0
            turn_segments = broadcast_template.value.segments(row["role"], row["text"])
            segments += turn_segments
            n_tokens += sum(len(segment.ids) for segment in turn_segments)
        yield segments

    def tokenize_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return _batch_rows(
            (*key.values(), part_number, *build_ids_and_mask(segments))
            for (key, first_part), section in groupby(
                _iter_rows(batches), itemgetter("key", "first_part")
            )
            for part_number, segments in enumerate(
                split_into_parts(section), first_part
            )
        )

    section = floor(col("turn") / turns_per_section).alias("section")
    key = F.struct("conv_id", section).alias("key")
    keyed_df = turns.select(key, "turn", text_or_empty("role"), text_or_empty())
    token_schema = struct(
        part=BIGINT, input_ids=ArrayType(INT), loss_mask=ArrayType(BOOLEAN)
    )
    schema = struct(keyed_df.schema["key"].dataType, token_schema)
    return map_batches(
        _repartition_and_sort(keyed_df, turns_per_section), tokenize_partition, schema
    )


def decode_conversations(formatted: DataFrame, template: ChatTemplate) -> DataFrame:
    """Decode each row's ids and mask into ``turns``, ``trained_text`` and ``formatted_chars``."""
    broadcast_template = formatted.sparkSession.sparkContext.broadcast(template)

    def decode_batch(batch: pa.RecordBatch) -> Iterator[tuple]:
        template = broadcast_template.value
        part_keys = batch.select(_PART_KEY).to_pylist()
        for part_key, ids, mask in zip(
            part_keys, batch["input_ids"], batch["loss_mask"]
        ):
            ids = ids.values.to_numpy()
            mask = mask.values.to_numpy(zero_copy_only=False)
            texts = template.turns(ids), template.trained_text(ids, mask)
            yield *part_key.values(), *texts, len(template.decode(ids))

    turns_type = ArrayType(struct(role=STRING, text=STRING))
    decoded_schema = struct(
        turns=turns_type, trained_text=STRING, formatted_chars=BIGINT
    )
    return map_batches(
        formatted.select(*_PART_KEY, "input_ids", "loss_mask"),
        lambda batches: _batch_rows(chain.from_iterable(map(decode_batch, batches))),
        struct(_select_schema(formatted, *_PART_KEY), decoded_schema),
    )


def conversation_digests(decoded: DataFrame) -> DataFrame:
    """Compute sizes and SHA-256 digests for validating decoded conversations against the source.

    ``decoded`` is the output of :func:`decode_conversations`. ``turns_sha256`` covers each role and
    text followed by a newline, and ``loss_sha256`` covers the trained text. The parts of a
    conversation are hashed incrementally, one at a time.
    """

    def digest_conversation(conv_id: object, parts: Iterable[dict]) -> tuple:
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = loss_chars = formatted_chars = 0
        for part in parts:
            turns_hash.update(
                "".join(f"{t['role']}\n{t['text']}\n" for t in part["turns"]).encode()
            )
            loss_hash.update(part["trained_text"].encode())
            n_turns += len(part["turns"])
            loss_chars += len(part["trained_text"])
            formatted_chars += part["formatted_chars"]
        return (
            conv_id,
            n_turns,
            turns_hash.hexdigest(),
            loss_chars,
            loss_hash.hexdigest(),
            formatted_chars,
        )

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        conversations = groupby(_iter_rows(batches), itemgetter("conv_id"))
        return _batch_rows(
            digest_conversation(conv_id, parts) for conv_id, parts in conversations
        )

    schema = struct(
        _select_schema(decoded, "conv_id"),
        n_turns=BIGINT,
        turns_sha256=STRING,
        loss_chars=BIGINT,
        loss_sha256=STRING,
        formatted_chars=BIGINT,
    )
    sorted_df = decoded.repartition("conv_id").sortWithinPartitions(
        *map(asc_nulls_last, _PART_KEY)
    )
    return map_batches(sorted_df, digest_partition, schema)


def _repartition_and_sort(df: DataFrame, expected_size: int) -> DataFrame:
    """Sort each section within one partition, range-partitioning skewed sections across several."""
    key_counts = materialize(df.groupBy("key").agg(count("*").alias("n_rows")))
    hot_keys = find_hot_keys(key_counts, "key", least=expected_size)
    sort_cols = ["key", "turn", "role", "text"]
    regular_df = df.join(hot_keys, "key", "left_anti").repartition("key")
    skewed_df = (
        df.join(hot_keys, "key", "left_semi")
        .withColumn("origin", spark_partition_id())
        .repartitionByRange(*sort_cols, "origin")
        .select(
            *sort_cols,
            shiftleft(spark_partition_id().cast("long"), 32).alias("first_part"),
        )
    )
    partitioned_dfs = regular_df.withColumn("first_part", lit(0)), skewed_df
    return union_all(
        subset.sortWithinPartitions(*sort_cols) for subset in partitioned_dfs
    )


def _select_schema(df: DataFrame, *names: str) -> StructType:
    return struct(**{name: df.schema[name].dataType for name in names})


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            yield from batch.slice(start, _ROWS_PER_BATCH).to_pylist()


def _batch_rows(rows: Iterator[tuple]) -> Iterator[Columns]:
    while batch := list(islice(rows, _ROWS_PER_BATCH)):
        yield [list(column) for column in zip(*batch)]
