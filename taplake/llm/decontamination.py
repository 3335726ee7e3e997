"""Detect benchmark contamination in documents by approximate matching with a q-gram filter.

A window of w characters within edit distance k of a substring shares at least
w + 1 - q * (k + 1) of its q-grams with it, all on k + 1 adjacent diagonals of the alignment
matrix (Rasmussen, Stoye and Myers, "Efficient q-gram filters for finding all epsilon-matches
over a given length", 2006). Shared q-grams are counted in overlapping bands of diagonals, and
only windows that reach this threshold are verified by banded alignment. The filter has no false
negatives.

Both sides are lowercased, and each run of non-alphanumeric characters is collapsed to one space.
The benchmark is broadcast in blocks, so the corpus is never shuffled.
"""

import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from taplake.llm.arrays import (
    byte_lengths,
    code_points,
    hash_ngrams,
    lengths_to_offsets,
    iter_batch_slices,
    concat_ranges,
)
from taplake.llm.corpus import (
    document_key_columns,
    document_join_condition,
    sanitize_text,
)
from taplake.workspace import stage

BLOCK_CHARS = 4 << 20
_SCAN_BYTES = 1 << 19
_HITS_PER_BATCH = 1 << 18
_WINDOWS_PER_BATCH = 1 << 13
_BARRIER, _SPACE = 0, ord(" ")
_LEAKS_SCHEMA = "doc_id bigint, text_hash bigint, item_id bigint, start bigint, end bigint, edits int"


@dataclass(frozen=True)
class MatchTolerance:
    """An item has leaked if ``window`` consecutive characters match within ``edits`` edits.

    A shorter item must match in full, with an edit budget proportional to its length and capped
    to leave one q-gram intact. Items under ``gram`` characters are too short to indicate
    contamination and never match.
    """

    window: int = 64
    edits: int = 4
    gram: int = 10

    def __post_init__(self):
        if self.window < self.gram * (self.edits + 1):
            raise ValueError("so many edits can destroy every q-gram of a window")

    @property
    def band_step(self) -> int:
        """The stride between consecutive bands, in diagonals."""
        return 2 * (self.edits + 1)

    @property
    def band_width(self) -> int:
        """The number of diagonals per band, with enough overlap for any alignment to fit in one."""
        return self.band_step + self.edits


class _NormalizedTexts:
    """Normalized texts concatenated into one symbol array, with sentinel padding around each."""

    def __init__(self, texts: list[str], folding: np.ndarray, pad_width: int):
        padding = " " * pad_width
        self.source_starts = (
            lengths_to_offsets([len(text) + pad_width for text in texts]) + pad_width
        )
        symbols = folding.take(code_points(padding.join(["", *texts, ""])))
        keep_mask = symbols != _SPACE
        keep_mask[1:] = keep_mask[1:] | keep_mask[:-1]
        pad_positions = (
            self.source_starts[:, None] - np.arange(1, pad_width + 1)
        ).ravel()
        symbols[pad_positions], keep_mask[pad_positions] = _BARRIER, True

        self.sources = np.flatnonzero(keep_mask)
        self.symbols = symbols.take(self.sources)
        bounds = np.searchsorted(self.sources, self.source_starts)
        self.starts = bounds[:-1]
        self.ends = bounds[1:] - pad_width
        self.ends -= self.symbols[self.ends - 1] == _SPACE
        self.symbols[self.ends] = _BARRIER

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.starts, positions, "right") - 1

    def source_of(self, positions: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
        clipped = np.clip(
            positions, self.starts[text_indices], self.ends[text_indices] - 1
        )
        return self.sources[clipped] - self.source_starts[text_indices]


class _QGramIndex:
    """A q-gram index over one block of benchmark items."""

    def __init__(self, items: list[Row], tolerance: MatchTolerance):
        self.tolerance = tolerance
        self.item_ids = pa.array([item.item_id for item in items], pa.int64())
        characters = map(chr, range(sys.maxunicode + 1))
        self.folding = code_points(
            "".join(c.lower()[0] if c.isalnum() else " " for c in characters)
        )
        self.items = _NormalizedTexts(
            [item.text for item in items], self.folding, tolerance.band_width
        )
        self.size = len(self.items.symbols)

        lengths = self.items.ends - self.items.starts
        self.widths = np.minimum(lengths, tolerance.window)
        scaled_budgets = self.widths * tolerance.edits // tolerance.window
        self.budgets = np.minimum(scaled_budgets, self.widths // tolerance.gram - 1)
        self.needed = self.widths + 1 - tolerance.gram * (self.budgets + 1)

        positions = concat_ranges(
            self.items.starts, np.maximum(lengths - tolerance.gram + 1, 0)
        )
        hashes = hash_ngrams(self.items.symbols, tolerance.gram)[positions]
        order = np.argsort(hashes)
        self.hashes = hashes[order]
        self.places = positions[order]
        self.sieve_bits = min(26, len(hashes).bit_length() + 6)
        self.sieve = np.zeros(1 << self.sieve_bits, bool)
        self.sieve[self._cells(hashes)] = True

    def _cells(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> (64 - self.sieve_bits)).view(np.int64)

    def _shared_grams(
        self, symbols: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield text and item positions of q-gram hits; batches overlap by one alignment length."""
        hashes = hash_ngrams(symbols, self.tolerance.gram)
        positions = np.flatnonzero(self.sieve.take(self._cells(hashes)))
        starts = np.searchsorted(self.hashes, hashes[positions])
        counts = np.searchsorted(self.hashes, hashes[positions], "right") - starts
        overlap = self.tolerance.window + self.tolerance.edits
        for batch_slice in iter_batch_slices(counts, _HITS_PER_BATCH):
            batch_slice = slice(
                batch_slice.start,
                np.searchsorted(positions, positions[batch_slice.stop - 1] + overlap),
            )
            yield np.repeat(positions[batch_slice], counts[batch_slice]), self.places[
                concat_ranges(starts[batch_slice], counts[batch_slice])
            ]

    def _candidates(
        self, text_positions: np.ndarray, item_positions: np.ndarray
    ) -> np.ndarray:
        """Return windows with enough hits in a band, encoded as ``band * size + window start``."""
        bands, band_offsets = np.divmod(
            text_positions - item_positions, self.tolerance.band_step
        )
        hits = bands * self.size + item_positions
        hits = np.sort(
            np.concatenate(
                [hits, hits[band_offsets < self.tolerance.edits] - self.size]
            )
        )
        item_indices = self.items.text_at(hits % self.size)
        last_hit_indices = np.arange(len(hits)) + self.needed[item_indices] - 1
        origins = hits - hits % self.size
        widths = self.widths[item_indices]

        low = hits.take(last_hit_indices, mode="clip") + self.tolerance.gram - widths
        low = np.maximum(low, origins + self.items.starts[item_indices])
        high = np.minimum(hits, origins + self.items.ends[item_indices] - widths)
        meets_threshold = (last_hit_indices < len(hits)) & (low <= high)
        low = low[meets_threshold]
        high = high[meets_threshold]
        low[1:] = np.maximum(low[1:], high[:-1] + 1)
        return concat_ranges(low, high - low + 1)

    def _align(
        self, symbols: np.ndarray, candidates: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Run banded alignment; return each match's item index, end position and edit distance."""
        window = self.tolerance.window
        band_width = self.tolerance.band_width
        bands, starts = np.divmod(candidates, self.size)
        item_indices = self.items.text_at(starts)
        origins = starts + bands * self.tolerance.band_step
        item_symbols = self.items.symbols.take(
            starts + np.arange(window)[:, None], mode="clip"
        )
        text_symbols = symbols.take(
            origins + np.arange(window + band_width)[:, None], mode="clip"
        )
        diagonals = np.arange(band_width, dtype=np.int32)[:, None]
        widths = self.widths[item_indices]

        costs = np.zeros((band_width, len(starts)), np.int32)
        for row in range(widths.max()):
            next_costs = costs + (
                text_symbols[row : row + band_width] != item_symbols[row]
            )
            np.minimum(next_costs[:-1], costs[1:] + 1, out=next_costs[:-1])
            next_costs = np.minimum.accumulate(next_costs - diagonals) + diagonals
            costs = np.where(row < widths, next_costs, costs)
        edits = costs.min(axis=0)
        ends = origins + widths + costs.argmin(axis=0)
        is_match = edits <= self.budgets[item_indices]
        return item_indices[is_match], ends[is_match], edits[is_match]

    def search(self, docs: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Yield batches with a row for each benchmark item window matched in a document."""
        texts = _NormalizedTexts(
            docs["text"].to_pylist(), self.folding, self.tolerance.band_width
        )
        for hits in self._shared_grams(texts.symbols):
            candidates = self._candidates(*hits)
            for start in range(0, len(candidates), _WINDOWS_PER_BATCH):
                candidate_batch = candidates[start : start + _WINDOWS_PER_BATCH]
                item_indices, ends, edits = self._align(texts.symbols, candidate_batch)
                doc_indices = texts.text_at(ends - 1)
                yield pa.record_batch(
                    {
                        "doc_id": docs["doc_id"].take(doc_indices),
                        "text_hash": docs["text_hash"].take(doc_indices),
                        "item_id": self.item_ids.take(item_indices),
                        "start": texts.source_of(
                            ends - self.widths[item_indices], doc_indices
                        ),
                        "end": texts.source_of(ends - 1, doc_indices) + 1,
                        "edits": edits,
                    }
                )


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_chars: int
) -> Iterator[list[Row]]:
    block, size = [], 0
    for item in benchmark.select(
        "item_id", sanitize_text().alias("text")
    ).toLocalIterator():
        if block and size + len(item.text) > block_chars:
            yield block
            block, size = [], 0
        block.append(item)
        size += len(item.text) + 1
    yield block


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Return one row per document (``doc_id``, ``text_hash``) and matching ``item_id``.

    ``start`` and ``end`` are code point offsets spanning all matches, accurate to within the
    edits, and ``edits`` is the lowest edit distance. The benchmark is broadcast in blocks of at
    most ``block_chars`` characters, or one oversized item, and the corpus is scanned once per
    block.

    Null and empty texts on either side never match, and long texts are not truncated. Null ids
    are reported like any other id, and duplicate rows are reported once. Other columns are
    ignored. If either input is empty, so is the result.
    """
    texts_df = docs.select(*document_key_columns(), sanitize_text().alias("text"))

    def find_block_matches(items: list[Row]) -> DataFrame:
        index = docs.sparkSession.sparkContext.broadcast(_QGramIndex(items, tolerance))

        def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for batch_slice in iter_batch_slices(
                    byte_lengths(batch["text"]), _SCAN_BYTES
                ):
                    yield from index.value.search(batch[batch_slice])

        return texts_df.mapInArrow(search, _LEAKS_SCHEMA)

    matches_df = reduce(
        DataFrame.union,
        map(find_block_matches, _iter_benchmark_blocks(benchmark, block_chars)),
    )
    return matches_df.groupBy("doc_id", "text_hash", "item_id").agg(
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        F.min("edits").alias("edits"),
    )


def flag_leaks(
    docs: DataFrame, benchmark: DataFrame, tolerance: MatchTolerance = MatchTolerance()
) -> DataFrame:
    """Return ``doc_id``, a ``contaminated`` flag and the detected ``leaks`` for each input row.

    Edge cases are handled as in ``find_leaks``, except that duplicate rows are preserved.
    """
    leak = F.struct("item_id", "start", "end", "edits")
    by_document = find_leaks(docs, benchmark, tolerance).groupBy("doc_id", "text_hash")
    leaks_df = stage(
        by_document.agg(F.sort_array(F.collect_list(leak)).alias("leaks")), "leaks"
    )
    return docs.join(leaks_df, document_join_condition(docs, leaks_df), "left").select(
        docs["doc_id"],
        leaks_df["leaks"].isNotNull().alias("contaminated"),
        F.coalesce(leaks_df["leaks"], F.array()).alias("leaks"),
    )


def drop_leaks(
    docs: DataFrame, benchmark: DataFrame, tolerance: MatchTolerance = MatchTolerance()
) -> DataFrame:
    """Drop the documents reported by ``find_leaks``, preserving all columns."""
    leaks_df = find_leaks(docs, benchmark, tolerance)
    contaminated_df = stage(leaks_df.select("doc_id", "text_hash").distinct(), "leaks")
    return docs.join(
        contaminated_df, document_join_condition(docs, contaminated_df), "left_anti"
    )
