"""SentencePiece encoding and decoding, with words deduplicated across the corpus for encoding.

SentencePiece marks the start of each word with U+2581. As long as no piece contains that marker
after another character, pieces cannot cross from one marked word (a *chunk*) into the next. Each
distinct chunk in the corpus can therefore be tokenized exactly once, in its bucket, and its token
ids joined back to every occurrence.
"""

import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from taplake.llm import blocks
from taplake.llm.arrays import (
    byte_view,
    lists_from_offsets,
    lengths_to_offsets,
    strings_from_offsets,
)

BLOCK_BYTES = 8 << 20
DEFAULT_MODEL = "piece_bpe_32k.model"
WORD_START_MARKER = "▁"
_CHUNKS_SCHEMA = f"{blocks.ROUTING_SCHEMA}, chunks {blocks.PACKED_STRINGS_TYPE}"
_SEGMENTED_SCHEMA = f"{blocks.ROUTING_SCHEMA}, ids {blocks.PACKED_STRINGS_TYPE}"


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece model, broadcast once to every executor."""

    content: Broadcast
    id_type: np.dtype
    begin_id: int
    end_id: int

    def processor(self) -> SentencePieceProcessor:
        """Create a processor from the broadcast model."""
        return SentencePieceProcessor(model_proto=self.content.value)


def load_model(spark: SparkSession, path: str | None = None) -> PieceModel:
    """Load and broadcast a model file, by default ``DEFAULT_MODEL`` in ``$TOKENIZER_DIR``.

    Raises ``ValueError`` if any piece crosses a word boundary.
    """
    model_proto = Path(
        path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    ).read_bytes()
    processor = SentencePieceProcessor(model_proto=model_proto)
    vocab_size = processor.get_piece_size()
    for piece in processor.id_to_piece(list(range(vocab_size))):
        if WORD_START_MARKER in piece.lstrip(WORD_START_MARKER):
            raise ValueError(f"the piece {piece!r} crosses a whitespace marker")
    broadcast_model = spark.sparkContext.broadcast(model_proto)
    return PieceModel(
        broadcast_model,
        np.min_scalar_type(vocab_size),
        processor.bos_id(),
        processor.eos_id(),
    )


def _decode_ids(id_lists: pa.Array, processor: SentencePieceProcessor) -> pa.Array:
    ids = id_lists.flatten().to_numpy()
    bounds = pairwise(
        lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
    )
    texts = (processor.decode(ids[start:end].tolist()) or "" for start, end in bounds)
    return pa.array(texts, pa.string())


class _Block:
    """A block's distinct chunks sorted by bucket, with the chunk index for each position."""

    def __init__(self, block_table: pa.Table, num_buckets: int):
        self.doc_ids, texts = blocks.sort_block(block_table)
        data, offsets = byte_view(blocks.unpack_strings(texts))
        is_marker = data == ord(" ")
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = is_marker[1:] & ~is_marker[:-1]
        is_boundary[offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        encoded = strings_from_offsets(data, chunk_offsets).dictionary_encode()

        distinct_chunks = encoded.dictionary.to_numpy(zero_copy_only=False)
        buckets = np.fromiter(map(zlib.crc32, distinct_chunks), np.int64) % num_buckets
        order = np.argsort(buckets, kind="stable")
        self.chunks = encoded.dictionary.take(order)
        self.buckets = buckets[order]
        self.chunk_at = np.argsort(order).astype(np.int32)[encoded.indices.to_numpy()]
        self.document_offsets = np.searchsorted(chunk_offsets, offsets)


@dataclass(frozen=True)
class _Encoder:
    """The per-block and per-bucket steps of the encoding pipeline."""

    model: PieceModel
    buckets: int
    with_decoded: bool

    def mark(self, batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        """Normalize texts, replace markers with spaces, and compress for their single shuffle."""
        normalize = self.model.processor().normalize
        for texts in batches:
            normalized = (
                normalize(text.as_py()).replace(WORD_START_MARKER, " ").encode()
                for text in texts
            )
            yield blocks.packed(pa.array(normalized, pa.large_binary()))

    def send_chunks(self, block_table: pa.Table) -> pa.Table:
        block = _Block(block_table, self.buckets)
        return blocks.requests(block_table, block.buckets, chunks=block.chunks)

    def segment(self, request_table: pa.Table) -> pa.Table:
        chunks, offsets = blocks.unbundle(request_table["chunks"])
        encoded = chunks.dictionary_encode()
        processor = self.model.processor()
        # Most models prepend a marker (the dummy prefix) to any non-empty text.
        dummy_prefix = processor.normalize("a").removesuffix("a")
        distinct_chunks = encoded.dictionary.cast(pa.string()).to_numpy(
            zero_copy_only=False
        )
        words = [
            chunk.replace(" ", WORD_START_MARKER).removeprefix(dummy_prefix)
            for chunk in distinct_chunks
        ]
        marker_only_ids = [processor.piece_to_id(WORD_START_MARKER)]
        id_lists = [
            ids or marker_only_ids for ids in processor.encode(words, num_threads=1)
        ]

        ids = np.fromiter(chain.from_iterable(id_lists), self.model.id_type)
        byte_sizes = np.fromiter(map(len, id_lists), np.int64) * ids.itemsize
        ids_by_chunk = strings_from_offsets(
            ids.view(np.uint8), lengths_to_offsets(byte_sizes)
        )
        return blocks.build_replies(
            request_table,
            ids=blocks.bundle(ids_by_chunk.take(encoded.indices), offsets),
        )

    def join_ids(self, block_table: pa.Table, reply_table: pa.Table) -> pa.Table:
        block = _Block(block_table, self.buckets)
        data, offsets = byte_view(
            blocks.merge_replies(reply_table, "ids").take(block.chunk_at)
        )
        ids = data.view(self.model.id_type)
        id_lists = lists_from_offsets(
            ids.astype(np.int32), offsets[block.document_offsets] // ids.itemsize
        )
        columns = {"doc_id": block.doc_ids, "ids": id_lists}
        if self.with_decoded:
            columns["decoded"] = _decode_ids(id_lists, self.model.processor())
        return pa.table(columns)


def encode(
    docs: DataFrame,
    model: PieceModel,
    add_bos: bool = False,
    add_eos: bool = True,
    with_decoded: bool = False,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each row's ``doc_id`` and the SentencePiece token ``ids`` for its full text.

    ``with_decoded`` adds the output of ``decode`` without a second round trip to Python.
    Null or empty texts produce only the requested BOS and EOS ids. Null ids, duplicate ids and
    duplicate rows are preserved. Other columns are ignored, and empty input gives empty output.
    """
    prefix, suffix = [model.begin_id] * add_bos, [model.end_id] * add_eos
    if min(prefix + suffix, default=0) < 0:
        raise ValueError("the model has no such begin or end id")
    blocks_df, layout = blocks.assign_blocks(docs, block_bytes)
    encoder = _Encoder(model, layout.count, with_decoded)
    blocks_df = blocks_df.withColumn(
        "text", F.arrow_udf(encoder.mark, "binary")("text")
    )
    chunks_df = layout.per_block(blocks_df, encoder.send_chunks, _CHUNKS_SCHEMA)
    segmented_df = layout.per_bucket(chunks_df, encoder.segment, _SEGMENTED_SCHEMA)
    schema = "doc_id bigint, ids array<int>" + ", decoded string" * with_decoded
    encoded_df = layout.per_block(blocks_df, encoder.join_ids, schema, segmented_df)
    prefix, suffix = (F.lit(ids).cast("array<int>") for ids in (prefix, suffix))
    return encoded_df.withColumn("ids", F.concat(prefix, "ids", suffix))


def decode(ids: Column | str, model: PieceModel) -> Column:
    """Decode arrays of token ids to text; null or empty arrays decode to an empty string."""

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        processor = model.processor()
        for id_lists in batches:
            yield _decode_ids(id_lists, processor)

    return F.arrow_udf(decode_batches, "string")(ids)
