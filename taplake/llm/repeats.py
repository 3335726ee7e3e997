"""Exact substring deduplication across documents, using run-length indexes.

An index of the whole corpus would not fit in one task, so the corpus is partitioned across many
small indexes. A *window* is a substring of the minimum match length. Its *anchor* (minimizer) is
the lowest hash of its n-grams, so equal windows have equal anchors. Consecutive windows with the
same anchor form a *passage*.

1. Count anchors across the corpus. A passage with a unique anchor cannot be a duplicate.
2. Shuffle the remaining passages to buckets by anchor. To handle skew, split the passages of hot
   anchors into individual windows and partition those by window hash instead.
3. Index each bucket's passages and stream their matching statistics. Long matches link the
   occurrences of each window, which identifies the earliest document that contains it.
4. Remove from each document the windows that occur in an earlier document.

Identical texts and passages within a block are deduplicated before the shuffle. Hashes are only
used for partitioning; matches are always determined by comparing bytes.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taplake.llm import blocks
from taplake.llm.arrays import (
    byte_lengths,
    byte_view,
    run_start_mask,
    hash_ngrams,
    lists_from_offsets,
    lengths_to_offsets,
    iter_batch_slices,
    concat_ranges,
    mix_hashes,
    strings_from_offsets,
)
from taplake.llm.run_index import RunIndex

BLOCK_BYTES = 4 << 20
MAX_ANCHOR_PASSAGES = 32_768
_SCAN_BYTES = 1 << 15
_INDEX_BYTES = 1 << 18
_UNIQUE, _SHARED, _CROWDED = range(3)
_MAX_DOC_ID = np.iinfo(np.int64).max

_ANCHORS_SCHEMA = f"{blocks.ROUTING_SCHEMA}, keys array<int>, counts array<int>"
_VERDICTS_SCHEMA = f"{blocks.ROUTING_SCHEMA}, verdicts array<tinyint>"
_PASSAGES_SCHEMA = f"{blocks.ROUTING_SCHEMA}, keys array<int>, holders array<long>, passages {blocks.PACKED_STRINGS_TYPE}"
_MATCHES_SCHEMA = f"{blocks.ROUTING_SCHEMA}, earliest array<long>"
_RESULT_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"


class _Passages(NamedTuple):
    """Parallel arrays of each passage's start offset in its block, window count and routing key."""

    starts: np.ndarray
    windows: np.ndarray
    keys: np.ndarray

    def take(self, selection: np.ndarray) -> "_Passages":
        return _Passages(*(values[selection] for values in self))

    def cut(self, max_windows: int) -> "_Passages":
        n_chunks = -(-self.windows // max_windows)
        starts, windows, keys = (np.repeat(values, n_chunks) for values in self)
        offsets = concat_ranges(0, n_chunks) * max_windows
        return _Passages(
            starts + offsets, np.minimum(windows - offsets, max_windows), keys
        )

    def positions(self) -> np.ndarray:
        return concat_ranges(self.starts, self.windows)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while step := min(covered, width - covered):
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _min_doc_id_per_window(
    passages: pa.Array, doc_ids: np.ndarray, window_size: int
) -> np.ndarray:
    """Return, for each window, the lowest document ID among the passages that contain it."""
    index = RunIndex(passages)
    window_counts = index.lengths - window_size + 1
    window_ids = np.empty(index.ends[-1], np.int64)
    parents = np.arange(window_counts.sum())
    window_ids[concat_ranges(index.ends - index.lengths, window_counts)] = parents
    for positions, sources, lengths in index.matching_statistics():
        is_match = lengths >= window_size
        parents[window_ids[positions[is_match]]] = window_ids[sources[is_match]]
    while not np.array_equal(grandparents := parents[parents], parents):
        parents = grandparents
    min_doc_ids = np.full(len(parents), _MAX_DOC_ID)
    np.minimum.at(min_doc_ids, parents, np.repeat(doc_ids, window_counts))
    return min_doc_ids[parents]


class _Block:
    """A block's documents, concatenated into a byte buffer in ID order and split into passages."""

    def __init__(self, rows: pa.Table, window_size: int, n_buckets: int):
        self.length, self.buckets = window_size, n_buckets
        self.doc_ids, texts = blocks.sort_block(rows)
        self.ranks = self.doc_ids.fill_null(_MAX_DOC_ID).to_numpy()
        self.data, self.offsets = byte_view(texts)
        # Longer anchors yield fewer chance matches; shorter anchors yield fewer passages.
        self.anchor_length = max(1, window_size * 9 // 16)
        self.width = window_size - self.anchor_length + 1
        codes = texts.dictionary_encode().indices.to_numpy()
        self.is_copy = (
            self.ranks[run_start_mask(np.maximum.accumulate(codes))][codes] < self.ranks
        )
        self.passages = self._find_passages()

    def document_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, "right") - 1

    def _key(self, hashes: np.ndarray) -> np.ndarray:
        """Build routing keys with the bucket in the high 32 bits and hash bits in the low 32."""
        return (mix_hashes(hashes) % np.uint64(self.buckets << 32)).astype(np.int64)

    def _find_passages(self) -> _Passages:
        run_starts = [np.empty(0, np.int64)]
        anchors = [np.empty(0, np.uint64)]
        for start in range(0, len(self.data), _SCAN_BYTES):
            chunk = self.data[start : start + _SCAN_BYTES + self.length - 1]
            min_hashes = _sliding_minimum(
                hash_ngrams(chunk, self.anchor_length), self.width
            )
            boundaries = np.flatnonzero(run_start_mask(min_hashes))
            run_starts.append(start + boundaries)
            anchors.append(min_hashes[boundaries])
        run_starts = np.concatenate(run_starts)
        anchors = np.concatenate(anchors)

        # Clip the runs of equal anchors to each document's range of windows.
        first = self.offsets[:-1]
        stop = self.offsets[1:] - self.length + 1
        first_run = np.searchsorted(run_starts, first, "right") - 1
        counts = np.where(
            (first < stop) & ~self.is_copy,
            np.searchsorted(run_starts, stop) - first_run,
            0,
        )
        runs = concat_ranges(first_run, counts)
        starts = np.maximum(run_starts[runs], np.repeat(first, counts))
        stops = np.minimum(
            np.append(run_starts, len(self.data))[runs + 1], np.repeat(stop, counts)
        )
        return _Passages(starts, stops - starts, self._key(anchors[runs])).cut(
            self.width
        )

    def texts_of(self, passages: _Passages) -> pa.Array:
        max_len = self.width + self.length - 1
        lengths = passages.windows + self.length - 1
        padded = sliding_window_view(np.pad(self.data, (0, max_len)), max_len)[
            passages.starts
        ]
        return strings_from_offsets(
            padded[np.arange(max_len) < lengths[:, None]], lengths_to_offsets(lengths)
        )

    def _first_copies(self, passages: _Passages) -> tuple[_Passages, _Passages]:
        """Return the distinct passages and the first occurrence of each input passage."""
        codes = self.texts_of(passages).dictionary_encode().indices.to_numpy()
        distinct = passages.take(run_start_mask(np.maximum.accumulate(codes)))
        return distinct, distinct.take(codes)

    def candidates(self, labels: np.ndarray) -> tuple[_Passages, list[tuple]]:
        """Return the distinct passages to index, sorted by key, and passage-to-source mappings."""
        labels = labels[np.unique(self.passages.keys, return_inverse=True)[1]]
        shared, skewed = (
            self.passages.take(labels == label) for label in (_SHARED, _CROWDED)
        )
        distinct_shared, shared_sources = self._first_copies(shared)
        to_split, skewed_sources = self._first_copies(skewed)
        hashes = hash_ngrams(byte_view(self.texts_of(to_split))[0], self.length)
        positions = concat_ranges(
            lengths_to_offsets(to_split.windows + self.length - 1)[:-1],
            to_split.windows,
        )
        windows = to_split.cut(1)._replace(keys=self._key(hashes[positions]))
        distinct_windows, window_sources = self._first_copies(windows)
        to_index = _Passages(
            *map(np.concatenate, zip(distinct_shared, distinct_windows))
        )
        mappings = [
            (shared, shared_sources),
            (windows, window_sources),
            (skewed, skewed_sources),
        ]
        return to_index.take(np.argsort(to_index.keys, kind="stable")), mappings

    def without_windows(self, positions: np.ndarray) -> pa.Table:
        """Return the documents with the windows at ``positions`` (sorted ascending) removed."""
        doc_indices = self.document_at(positions)
        is_start = run_start_mask(doc_indices) | (
            np.diff(positions, prepend=0) > self.length
        )
        starts = positions[is_start]
        ends = positions[np.roll(is_start, -1)] + self.length
        doc_starts = self.offsets[doc_indices[is_start]]
        spans = pa.StructArray.from_arrays(
            [starts - doc_starts, ends - doc_starts], ["start", "end"]
        )
        span_offsets = np.searchsorted(starts, self.offsets)
        retained_offsets = (
            self.offsets - lengths_to_offsets(ends - starts)[span_offsets]
        )
        retained_bytes = np.delete(self.data, concat_ranges(starts, ends - starts))
        return pa.table(
            {
                "doc_id": self.doc_ids,
                "n_bytes": np.diff(self.offsets),
                "spans": lists_from_offsets(spans, span_offsets),
                "kept": strings_from_offsets(retained_bytes, retained_offsets),
            }
        )


@dataclass(frozen=True)
class _DuplicateSpanSearch:
    """The alternating per-block and per-bucket stages of the duplicate span search."""

    length: int
    buckets: int
    max_anchor_passages: int

    def send_anchors(self, rows: pa.Table) -> pa.Table:
        block = _Block(rows, self.length, self.buckets)
        keys, counts = np.unique(block.passages.keys, return_counts=True)
        payload = {"keys": keys.astype(np.int32), "counts": counts.astype(np.int32)}
        return blocks.requests(rows, keys >> 32, **payload)

    def count_anchors(self, requests: pa.Table) -> pa.Table:
        keys, offsets = blocks.unbundle(requests["keys"])
        codes = np.unique(keys, return_inverse=True)[1]
        totals = np.bincount(codes, blocks.unbundle(requests["counts"])[0])[codes]
        labels = np.select(
            [totals > self.max_anchor_passages, totals > 1], [_CROWDED, _SHARED]
        )
        return blocks.build_replies(
            requests, verdicts=blocks.bundle(labels.astype(np.int8), offsets)
        )

    def send_passages(self, rows: pa.Table, replies: pa.Table) -> pa.Table:
        block = _Block(rows, self.length, self.buckets)
        candidates, _ = block.candidates(blocks.merge_replies(replies, "verdicts"))
        return blocks.requests(
            rows,
            candidates.keys >> 32,
            keys=candidates.keys.astype(np.int32),
            holders=block.ranks[block.document_at(candidates.starts)],
            passages=block.texts_of(candidates),
        )

    def match_passages(self, requests: pa.Table) -> pa.Table:
        passages, offsets = blocks.unbundle(requests["passages"])
        encoded = passages.dictionary_encode()
        distinct = encoded.dictionary
        codes = encoded.indices.to_numpy()
        keys = np.empty(len(distinct), np.int32)
        doc_ids = np.full(len(distinct), _MAX_DOC_ID)
        keys[codes] = blocks.unbundle(requests["keys"])[0]
        np.minimum.at(doc_ids, codes, blocks.unbundle(requests["holders"])[0])

        counts = byte_lengths(distinct) - self.length + 1
        window_offsets = lengths_to_offsets(counts)
        key_order = np.argsort(keys)
        group_offsets = np.append(
            np.flatnonzero(run_start_mask(keys[key_order])), len(keys)
        )
        min_doc_ids = np.empty(window_offsets[-1], np.int64)
        for batch in iter_batch_slices(
            np.diff(group_offsets) * self.length, _INDEX_BYTES
        ):
            indices = key_order[group_offsets[batch.start] : group_offsets[batch.stop]]
            batch_min_ids = _min_doc_id_per_window(
                distinct.take(indices), doc_ids[indices], self.length
            )
            min_doc_ids[concat_ranges(window_offsets[indices], counts[indices])] = (
                batch_min_ids
            )
        results = min_doc_ids[concat_ranges(window_offsets[codes], counts[codes])]
        payload = blocks.bundle(results, lengths_to_offsets(counts[codes])[offsets])
        return blocks.build_replies(requests, earliest=payload)

    def remove_matches(self, rows: pa.Table, replies: pa.Table) -> pa.Table:
        block = _Block(rows, self.length, self.buckets)
        candidates, mappings = block.candidates(
            blocks.merge_replies(replies, "verdicts")
        )
        min_doc_ids = np.full(len(block.data), _MAX_DOC_ID)
        min_doc_ids[candidates.positions()] = blocks.merge_replies(replies, "earliest")
        for passages, sources in mappings:
            min_doc_ids[passages.positions()] = min_doc_ids[sources.positions()]
        n_windows = np.maximum(np.diff(block.offsets) - self.length + 1, 0)
        min_doc_ids[concat_ranges(block.offsets[:-1], n_windows * block.is_copy)] = (
            block.ranks[0]
        )
        matched = np.flatnonzero(min_doc_ids < _MAX_DOC_ID)
        is_duplicate = min_doc_ids[matched] < block.ranks[block.document_at(matched)]
        return block.without_windows(matched[is_duplicate])


def remove_duplicate_spans(
    docs: DataFrame,
    min_bytes: int = 50,
    block_bytes: int = BLOCK_BYTES,
    max_anchor_passages: int = MAX_ANCHOR_PASSAGES,
) -> DataFrame:
    """Remove substrings of at least ``min_bytes`` bytes that occur in a document with a lower ID.

    Returns one row per input row with ``doc_id``, ``n_bytes`` (UTF-8 length), the maximal removed
    ``spans`` (byte offsets, end exclusive) and the ``kept`` bytes, which may be cut mid-character.
    ``block_bytes`` and ``max_anchor_passages`` limit task memory and do not affect the result.

    Null text is treated as empty, and texts are never truncated. Null IDs sort last. Rows with
    the same ID are not deduplicated against each other, so duplicate rows get identical results.
    Other columns are ignored, and empty input yields empty output.
    """
    blocks_df, layout = blocks.assign_blocks(docs, block_bytes)
    search = _DuplicateSpanSearch(min_bytes, layout.count, max_anchor_passages)
    blocks_df = blocks_df.withColumn("text", F.col("text").cast("binary"))
    anchors_df = layout.per_block(blocks_df, search.send_anchors, _ANCHORS_SCHEMA)
    labels_df = layout.per_bucket(anchors_df, search.count_anchors, _VERDICTS_SCHEMA)
    passages_df = layout.per_block(
        blocks_df, search.send_passages, _PASSAGES_SCHEMA, labels_df
    )
    matches_df = layout.per_bucket(passages_df, search.match_passages, _MATCHES_SCHEMA)
    replies_df = labels_df.unionByName(matches_df, allowMissingColumns=True)
    return layout.per_block(
        blocks_df, search.remove_matches, _RESULT_SCHEMA, replies_df
    )
