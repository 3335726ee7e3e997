"""Batched lookups of distinct keys from blocks of documents against corpus-wide tables.

One row per word or byte position would shuffle many times the size of the corpus. Instead,
documents are hash-partitioned into evenly sized blocks, and keys into the same number of buckets.
Each block deduplicates its keys and sends one bundle per bucket, and the bucket replies to each
bundle in the order of its keys. This limits skew: a hot key that makes up a third of the corpus
still reaches its bucket only once per block.

Blocks, bundles and replies are deterministic and independent of row order, so Spark can safely
recompute partitions after losing an executor.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from taplake.llm.arrays import (
    byte_view,
    run_start_mask,
    lists_from_offsets,
    lengths_to_offsets,
    strings_from_offsets,
)
from taplake.llm.corpus import document_key_columns, sanitize_text
from taplake.workspace import materialize, stage

ROUTING_SCHEMA = "block int, bucket int"
PACKED_STRINGS_TYPE = "struct<data: binary, lengths: binary>"
_ROW_BYTES = 16
_TASK_BYTES, _MAX_TASKS = 16 << 20, 50_000

Step = Callable[..., pa.Table]


@dataclass(frozen=True)
class BlockLayout:
    """Layout of ``count`` blocks and ``count`` buckets, assigned round-robin to ``tasks`` tasks."""

    count: int
    tasks: int

    def _grouped(self, df: DataFrame, column: str) -> GroupedData:
        return df.repartitionById(self.tasks, F.col(column)).groupBy(column)

    def per_block(
        self,
        df: DataFrame,
        step: Step,
        schema: str,
        replies_df: DataFrame | None = None,
    ) -> DataFrame:
        """Apply ``step`` to each block, cogrouped with its replies if ``replies_df`` is given."""
        grouped = self._grouped(df, "block")
        if replies_df is None:
            return grouped.applyInArrow(lambda block: step(block), schema)
        cogrouped = grouped.cogroup(self._grouped(replies_df, "block"))
        return cogrouped.applyInArrow(
            lambda block, reply_table: step(block, reply_table), schema
        )

    def per_bucket(self, requests_df: DataFrame, step: Step, schema: str) -> DataFrame:
        """Apply ``step`` to the requests in each bucket."""
        return self._grouped(requests_df, "bucket").applyInArrow(
            lambda bucket: step(bucket), schema
        )


def assign_blocks(docs: DataFrame, block_bytes: int) -> tuple[DataFrame, BlockLayout]:
    """Return the ``block``, ``doc_id`` and ``text`` of each document, and the block layout.

    Duplicate texts share a block unless they would skew it, in which case they are salted by
    ``doc_id``. For a very large corpus, the block size grows with the square root of the corpus
    size, so that one entry from every block still fits in a bucket.
    """
    texts_df = docs.select(*document_key_columns(), sanitize_text().alias("text"))
    sizes_df = materialize(
        texts_df.groupBy("text_hash").agg(
            F.sum(F.octet_length("text").cast("bigint") + _ROW_BYTES).alias("bytes"),
            F.count("*").alias("copies"),
        )
    )
    total_bytes = sizes_df.agg(F.sum("bytes")).first()[0] or 0
    block_bytes = max(block_bytes, math.sqrt(total_bytes * _ROW_BYTES))
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    num_tasks = max(parallelism, min(math.ceil(total_bytes / _TASK_BYTES), _MAX_TASKS))
    num_blocks = num_tasks * max(1, math.ceil(total_bytes / block_bytes / num_tasks))

    is_skewed = (F.col("copies") > 1) & (F.col("bytes") > block_bytes / 4)
    skewed_df = stage(
        sizes_df.filter(is_skewed).select("text_hash", "copies"), "heavy-texts"
    )
    salt = F.when(F.col("copies").isNotNull(), F.col("doc_id"))
    block = (
        F.pmod(F.xxhash64("text_hash", salt), F.lit(num_blocks))
        .cast("int")
        .alias("block")
    )
    salted_df = texts_df.join(skewed_df, "text_hash", "left")
    return salted_df.select(block, "doc_id", "text"), BlockLayout(num_blocks, num_tasks)


def sort_block(block: pa.Table) -> tuple[pa.Array, pa.Array]:
    """Return a block's ids and texts in deterministic order: by id (nulls last), then by text."""
    sorted_block = block.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    return (
        sorted_block["doc_id"].combine_chunks(),
        sorted_block["text"].combine_chunks(),
    )


def packed(strings: pa.Array) -> pa.Array:
    """Compress each binary string with zstd, which cuts the shuffle size of text by a third."""
    compress = zstandard.ZstdCompressor(level=1).compress
    return pa.array(map(compress, strings.to_numpy(zero_copy_only=False)), pa.binary())


def unpack_strings(strings: pa.Array) -> pa.Array:
    """Decompress each binary string. Inverse of ``packed``."""
    decompress = zstandard.ZstdDecompressor().decompress
    return pa.array(
        map(decompress, strings.to_numpy(zero_copy_only=False)), pa.large_binary()
    )


def bundle(entries: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Group numbers into lists, or binary strings into ``PACKED_STRINGS_TYPE`` structs."""
    if isinstance(entries, np.ndarray):
        return lists_from_offsets(entries, offsets)
    data, starts = byte_view(entries)
    lengths = np.diff(starts).astype("<i4")
    fields = strings_from_offsets(data, starts[offsets]), strings_from_offsets(
        lengths, offsets * lengths.itemsize
    )
    return pa.StructArray.from_arrays(list(map(packed, fields)), ["data", "lengths"])


def unbundle(bundles: pa.ChunkedArray) -> tuple[np.ndarray | pa.Array, np.ndarray]:
    """Return the flattened entries and the bundle offsets. Inverse of ``bundle``."""
    bundles = bundles.combine_chunks()
    if isinstance(bundles, pa.ListArray):
        return bundles.flatten().to_numpy(), lengths_to_offsets(
            bundles.value_lengths().to_numpy()
        )
    (data, _), (lengths, offsets) = (
        byte_view(unpack_strings(field)) for field in bundles.flatten()
    )
    lengths = lengths.view("<i4")
    return (
        strings_from_offsets(data, lengths_to_offsets(lengths)),
        offsets // lengths.itemsize,
    )


def requests(
    block: pa.Table, buckets: np.ndarray, **entries: np.ndarray | pa.Array
) -> pa.Table:
    """Build one request row per bucket from the block's entries, which must be sorted by bucket."""
    starts = np.flatnonzero(run_start_mask(buckets))
    offsets = np.append(starts, len(buckets))
    routing = {
        "block": pa.repeat(block["block"][0], len(starts)),
        "bucket": buckets[starts].astype(np.int32),
    }
    return pa.table(
        routing | {name: bundle(values, offsets) for name, values in entries.items()}
    )


def build_replies(request_table: pa.Table, **bundles: pa.Array) -> pa.Table:
    """Build one reply row per request, routed back to the requesting block."""
    return pa.table(
        {"block": request_table["block"], "bucket": request_table["bucket"], **bundles}
    )


def merge_replies(reply_table: pa.Table, column: str) -> np.ndarray | pa.Array:
    """Concatenate the replies in ``column``, in the order of the block's entries."""
    return unbundle(reply_table.sort_by("bucket")[column].drop_null())[0]
