"""SentencePiece encoding via a lookup table of the corpus's distinct chunks, and decoding.

A chunk is a word plus its leading whitespace. As long as no piece spans a word and the whitespace
after it, a text's token ids are the concatenation of its chunks' ids. Each distinct chunk in the
corpus is therefore tokenized once, and its ids are joined back by position:

1. Each task splits its texts into blocks. Each block is dictionary-encoded: it lists its distinct
   chunks, and its texts become positions in that list. The result is stored, bucketed by block.
2. The chunk lists are shuffled into shards by chunk hash. Each shard tokenizes its distinct chunks
   once and returns, for every block, the ids of the chunks that the block listed.
3. The shard results are joined to the stored blocks, and the ids are looked up by position.

The texts are never shuffled, and even the most frequent word is shuffled only once per block.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, coalesce, col, octet_length
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType
from sentencepiece import SentencePieceProcessor

from wattshed.llm.batches import (
    SLICE_BYTES,
    Columns,
    map_batches,
    lengths_to_offsets,
    to_record_batch,
    release_memory_after_task,
    ship_package,
    slices,
)
from wattshed.llm.frames import store_bucketed, text_or_empty
from wattshed.llm.vocabularies import WORD_MARKER
from wattshed.schemas import BIGINT, BINARY, INT, STRING, struct
from wattshed.session import shuffle_partitions

BLOCK_BYTES = 2**25

# The shard count scales with the input size, which bounds each shard's chunk lookup table.
TEXT_BYTES_PER_SHARD = 2**26

# Delimiter for serialized chunk lists. This byte never occurs in valid UTF-8.
_SEPARATOR = b"\xff"

# Appending this normalizer spec to a serialized model overrides the model's own: no character
# map, no leading word marker, no whitespace trimming. Chunks are already normalized.
_NO_NORMALISER = b"\x1a\x06\x12\x00\x18\x00\x20\x00"

_SHARD_RESULT_SCHEMA = struct(block=BIGINT, shard=INT, packed_ids=BINARY)


class PieceModel:
    """A SentencePiece model whose pieces never cross chunk boundaries."""

    def __init__(self, path: str | Path):
        model_proto = Path(path).read_bytes()
        self.processor = SentencePieceProcessor(model_proto=model_proto)
        self.segmenter = SentencePieceProcessor(
            model_proto=model_proto + _NO_NORMALISER
        )
        self.size = self.processor.vocab_size()
        # The dtype must also fit the first unused id, which terminates each chunk's packed ids.
        self.packed_type = np.min_scalar_type(self.size)
        for piece in self.processor.id_to_piece(list(range(self.size))):
            if WORD_MARKER in piece.lstrip(WORD_MARKER):
                raise ValueError(
                    f"the piece {piece!r} of {path} crosses a word boundary"
                )

    def chunks(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Normalize and split ``texts``, returning all chunks and the chunk count per text."""
        normalized = [
            self.processor.normalize(text).replace(WORD_MARKER, " ").encode()
            for text in texts.to_pylist()
        ]
        data = b"".join(normalized)
        text_offsets = lengths_to_offsets([len(text) for text in normalized])
        is_space = np.frombuffer(data, np.uint8) == ord(" ")
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
        is_boundary[text_offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary).astype(np.int32)
        buffers = [None, pa.py_buffer(chunk_offsets), pa.py_buffer(data)]
        chunks = pa.Array.from_buffers(pa.binary(), len(chunk_offsets) - 1, buffers)
        return chunks, np.diff(np.searchsorted(chunk_offsets, text_offsets))

    def segment(self, chunk: bytes) -> bytes:
        """Tokenize one chunk and return its packed ids."""
        return self.pack(self.segmenter.encode(chunk.decode()))

    def pack(self, ids: list[int]) -> bytes:
        return np.array([*ids, self.size], self.packed_type).tobytes()

    def unpack(self, packed: bytes) -> pa.ListArray:
        """Split concatenated packed ids into one id list per chunk."""
        values = np.frombuffer(packed, self.packed_type)
        terminators = np.flatnonzero(values == self.size)
        offsets = lengths_to_offsets(np.diff(terminators, prepend=-1) - 1)
        return pa.ListArray.from_arrays(
            offsets, values[values != self.size].astype(np.int32)
        )

    def reserved_ids(self, add_bos: bool, add_eos: bool) -> tuple[list[int], list[int]]:
        """Return the special token ids to prepend (BOS) and append (EOS) to each text."""
        prefix = [self.processor.bos_id()] * add_bos
        suffix = [self.processor.eos_id()] * add_eos
        if -1 in prefix + suffix:
            raise ValueError("the model has no such start or end id")
        return prefix, suffix


class _ChunkedTexts(NamedTuple):
    """A slice of a block's texts: their flattened ``chunks`` and the chunk ``counts`` per text."""

    doc_ids: pa.Array
    chunks: pa.DictionaryArray
    counts: np.ndarray


def encode_pieces(
    docs: DataFrame,
    model_path: str | Path,
    add_bos: bool = False,
    add_eos: bool = True,
    round_trip: bool = False,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Encode each row's full ``text`` with SentencePiece and return ``doc_id, ids``.

    With ``round_trip``, also return ``decoded``: the text that :func:`decode_pieces` would produce,
    computed in the same pass.

    Null text is treated as empty and yields only the requested BOS and EOS ids. Null and duplicate
    document ids pass through, and other columns are ignored. Raises ``ValueError`` if the model
    has a piece that crosses a word boundary.
    """
    spark = docs.sparkSession
    model = spark.sparkContext.broadcast(PieceModel(model_path))
    special_ids = model.value.reserved_ids(add_bos, add_eos)
    texts = docs.select("doc_id", text_or_empty())
    n_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_shards = max(
        math.ceil(n_bytes / TEXT_BYTES_PER_SHARD), 4 * shuffle_partitions(spark)
    )

    id_type = texts.schema["doc_id"].dataType
    block_schema = struct(
        block=BIGINT, doc_id=id_type, positions=BINARY, shard=INT, chunks=BINARY
    )
    build_blocks = partial(
        _shard_blocks, model=model, n_shards=n_shards, block_bytes=block_bytes
    )
    blocks = store_bucketed(
        map_batches(texts, build_blocks, block_schema), ["block"], n_shards
    )

    chunk_lists = blocks.where(col("shard").isNotNull()).select(
        "block", "shard", "chunks"
    )
    doc_positions = blocks.where(col("shard").isNull()).select(
        "block", "doc_id", "positions"
    )
    return _join_by_position(
        doc_positions,
        _encode_shards(chunk_lists, model),
        model,
        special_ids,
        round_trip,
    )


def decode_pieces(encoded: DataFrame, model_path: str | Path) -> DataFrame:
    """Decode each row's ``ids`` with SentencePiece, adding or replacing the ``text`` column.

    Null and out-of-vocabulary ids are skipped; a null or empty list decodes to an empty string.
    """
    spark = encoded.sparkSession
    ship_package(spark)
    processor = spark.sparkContext.broadcast(
        SentencePieceProcessor(model_file=str(model_path))
    )

    @arrow_udf(STRING)
    def decode_udf(id_lists: pa.Array) -> pa.Array:
        return _decode(processor.value, id_lists)

    return encoded.withColumn("text", decode_udf(coalesce("ids", array())))


def _decode(processor: SentencePieceProcessor, id_lists: pa.Array) -> pa.Array:
    def decode(ids: pa.ListScalar) -> str:
        token_ids = ids.values.drop_null().to_numpy()
        valid_ids = token_ids[(token_ids >= 0) & (token_ids < processor.vocab_size())]
        return processor.decode(valid_ids.tolist()) if len(valid_ids) else ""

    return pa.array(map(decode, id_lists), pa.string(), size=len(id_lists))


def _accumulate_blocks(
    batches: Iterator[pa.RecordBatch], model: PieceModel, block_bytes: int
) -> Iterator[list[_ChunkedTexts]]:
    """Yield blocks of about ``block_bytes`` of text, keeping only its dictionary-encoded form."""
    parts, n_bytes = [], 0
    for batch in batches:
        for row_slice in slices(batch["text"], min(block_bytes, SLICE_BYTES)):
            texts = batch["text"][row_slice]
            chunks, counts = model.chunks(texts)
            # Copy the ids, because a slice would keep the whole batch in memory.
            doc_ids = pa.concat_arrays([batch["doc_id"][row_slice]])
            parts.append(_ChunkedTexts(doc_ids, chunks.dictionary_encode(), counts))
            n_bytes += texts.nbytes
            if n_bytes >= block_bytes:
                yield parts
                parts, n_bytes = [], 0
    if parts:
        yield parts


def _shard_blocks(
    batches: Iterator[pa.RecordBatch], model: Broadcast, n_shards: int, block_bytes: int
) -> Iterator[Columns]:
    """For each block, yield a row of distinct chunks per shard and a row of positions per text."""
    compressor = zstandard.ZstdCompressor()
    blocks = _accumulate_blocks(batches, model.value, block_bytes)
    for block_id, parts in enumerate(
        blocks, start=TaskContext.get().partitionId() << 32
    ):
        dictionaries = [part.chunks.dictionary for part in parts]
        merged = pa.concat_arrays(dictionaries).dictionary_encode()

        distinct_chunks = merged.dictionary.to_numpy(zero_copy_only=False)
        shard_ids = np.fromiter(map(zlib.crc32, distinct_chunks), np.int64) % n_shards
        order = np.argsort(shard_ids, kind="stable")
        shards, sizes = np.unique(shard_ids, return_counts=True)
        chunk_lists = [
            _SEPARATOR.join(distinct_chunks[order[a:b]])
            for a, b in pairwise(lengths_to_offsets(sizes))
        ]
        nulls = [None] * len(chunk_lists)
        yield [block_id] * len(chunk_lists), nulls, nulls, shards, list(
            map(compressor.compress, chunk_lists)
        )

        block_positions = np.argsort(order).astype("<i4")[merged.indices.to_numpy()]
        for part, start in zip(parts, lengths_to_offsets(list(map(len, dictionaries)))):
            positions = block_positions[start:][part.chunks.indices.to_numpy()]
            doc_positions = [
                positions[a:b].tobytes()
                for a, b in pairwise(lengths_to_offsets(part.counts))
            ]
            nulls = [None] * len(doc_positions)
            yield [block_id] * len(
                doc_positions
            ), part.doc_ids, doc_positions, nulls, nulls


def _encode_shards(chunk_lists: DataFrame, model: Broadcast) -> DataFrame:
    """Encode each chunk list to packed ids. Input and output are compressed for the shuffles."""
    schema = to_arrow_schema(_SHARD_RESULT_SCHEMA)

    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory_after_task()
        cache: dict[bytes, bytes] = {}
        compressor = zstandard.ZstdCompressor()
        for batch in batches:
            packed_ids = []
            for chunk_list in batch["chunks"]:
                chunks = zstandard.decompress(chunk_list.as_py()).split(_SEPARATOR)
                cache.update(
                    {
                        chunk: model.value.segment(chunk)
                        for chunk in chunks
                        if chunk not in cache
                    }
                )
                packed_ids.append(compressor.compress(b"".join(map(cache.get, chunks))))
            yield to_record_batch([batch["block"], batch["shard"], packed_ids], schema)

    return chunk_lists.groupBy("shard").applyInArrow(encode_shard, _SHARD_RESULT_SCHEMA)


def _join_by_position(
    doc_positions: DataFrame,
    shard_results: DataFrame,
    model: Broadcast,
    special_ids: tuple[list[int], list[int]],
    round_trip: bool,
) -> DataFrame:
    """Assemble each document's ids by looking up its positions in its block's lookup table.

    The ``special_ids`` are the first two entries of each table and wrap every document's ids.
    """
    output_schema = struct(
        doc_id=doc_positions.schema["doc_id"].dataType, ids=ArrayType(INT)
    )
    output_schema = (
        struct(output_schema, decoded=STRING) if round_trip else output_schema
    )
    arrow_schema = to_arrow_schema(output_schema)

    def gather_ids(batch: pa.RecordBatch, lookup: pa.ListArray) -> pa.RecordBatch:
        positions = [
            np.frombuffer(packed, "<i4") for packed in batch["positions"].to_pylist()
        ]
        chunk_ids = lookup.take(
            np.concatenate([part for pos in positions for part in ([0], pos + 2, [1])])
        )
        offsets = chunk_ids.offsets.take(
            lengths_to_offsets([len(pos) + 2 for pos in positions])
        )
        ids = pa.ListArray.from_arrays(offsets, chunk_ids.values)
        decoded = [_decode(model.value.processor, ids)] if round_trip else []
        return to_record_batch([batch["doc_id"], ids, *decoded], arrow_schema)

    def assemble_block(docs: pa.Table, shards: pa.Table) -> pa.Table:
        release_memory_after_task()
        packed = map(
            zstandard.decompress, shards.sort_by("shard")["packed_ids"].to_pylist()
        )
        lookup = model.value.unpack(
            b"".join([*map(model.value.pack, special_ids), *packed])
        )
        batches = [
            batch[row_slice]
            for batch in docs.to_batches()
            for row_slice in slices(batch["positions"])
        ]
        return pa.Table.from_batches(
            [gather_ids(batch, lookup) for batch in batches], arrow_schema
        )

    blocks = doc_positions.groupBy("block").cogroup(shard_results.groupBy("block"))
    return blocks.applyInArrow(assemble_block, output_schema)
