"""A run-length Burrows-Wheeler transform (BWT) index over the short passages in one task.

The index stores the BWT runs and one suffix array sample per run, taken at the end of the run
(Gagie, Navarro and Prezza, "Fully functional suffix trees and optimal text searching in BWT-runs
bounded space", 2020). Matching statistics are streamed through it from right to left (Boucher et
al., "PHONI: streamed matching statistics with multi-genome references", 2021).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from taplake.llm.arrays import byte_view, run_start_mask, lengths_to_offsets

_END_MARKER = 0xFF  # This byte never occurs in valid UTF-8.


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array by generalized prefix doubling. The last symbol must be unique."""
    order = np.arange(len(symbols))
    tied = np.arange(len(symbols))
    rank, prefix_length = symbols.astype(np.int64), 1
    while len(tied):
        bits = max(1, int(rank.max()).bit_length())
        starts = order[tied]
        keys = rank[starts]
        for part in range(1, 63 // bits):
            keys = keys << bits | rank.take(starts + part * prefix_length, mode="clip")
        key_order = np.argsort(keys)
        order[tied] = starts = starts[key_order]
        is_group_start = run_start_mask(keys[key_order])
        rank[starts] = np.maximum.accumulate(tied * is_group_start)
        tied = tied[~(is_group_start & np.append(is_group_start[1:], True))]
        prefix_length *= 63 // bits
    return order


class RunIndex:
    """A run-length BWT index of UTF-8 passages, each terminated by a unique end marker.

    Positions are offsets into the concatenated passages, including markers. ``ends`` holds the
    marker positions.
    """

    def __init__(self, passages: pa.Array):
        data, offsets = byte_view(passages)
        markers = np.arange(len(passages))
        self.lengths = np.diff(offsets)
        self.ends = offsets[1:] + markers
        text = np.append(
            np.insert(data, offsets[1:], _END_MARKER), np.zeros(8, np.uint8)
        )
        self._eights = np.ndarray(len(text) - 8, "<u8", text, strides=(1,))

        symbols = np.insert(data.astype(np.int32) + len(markers), offsets[1:], markers)
        suffix_array = build_suffix_array(symbols)
        bwt = symbols.astype(np.min_scalar_type(symbols.max()))[suffix_array - 1]
        is_run_start = run_start_mask(bwt)
        self.run_starts = np.flatnonzero(is_run_start)
        padded_mask = np.pad(is_run_start, (0, -len(is_run_start) % 64))
        self._heads = np.packbits(padded_mask, bitorder="little").view("<u8")
        self._heads_before = lengths_to_offsets(np.bitwise_count(self._heads))

        # LF mapping: prepending each run's symbol to its suffixes orders the runs by symbol.
        run_lengths = np.diff(self.run_starts, append=len(symbols))
        symbol_order = np.argsort(bwt[self.run_starts], kind="stable")
        end_samples = suffix_array[self.run_starts + run_lengths - 1]
        self._run_targets, self._sample_before = np.empty(
            (2, len(symbol_order)), np.int64
        )
        self._run_targets[symbol_order] = lengths_to_offsets(run_lengths[symbol_order])[
            :-1
        ]
        self._sample_before[symbol_order] = np.roll(end_samples[symbol_order], 1)

    def _run_of(self, rows: np.ndarray) -> np.ndarray:
        prefix_bits = self._heads[rows >> 6] << (63 - (rows & 63)).astype(np.uint64)
        return self._heads_before[rows >> 6] + np.bitwise_count(prefix_bits) - 1

    def _common_length(
        self, left: np.ndarray, right: np.ndarray, limit: int
    ) -> np.ndarray:
        lengths = np.zeros(len(left), np.int64)
        active = np.arange(len(left))
        for offset in range(0, limit, 8):
            diff_bits = (
                self._eights[left[active] + offset]
                ^ self._eights[right[active] + offset]
            )
            lengths[active] += np.bitwise_count(~diff_bits & (diff_bits - 1)) >> 3
            active = active[diff_bits == 0]
        return np.minimum(lengths, limit)

    def matching_statistics(
        self,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield text positions with the start and length of each one's longest match.

        Each position is matched only against lexicographically smaller suffixes, which excludes
        self-matches while still linking all occurrences of a string. All passages advance one
        byte per step. Within a run, the match is extended by that byte; at the start of a run,
        it is recomputed from the end sample of the preceding run.
        """
        rows = np.arange(len(self.ends))
        positions = self.ends
        passage_lengths = self.lengths
        sources = np.roll(self.ends, 1)
        lengths = np.zeros(len(rows), np.int64)
        for step in range(1, self.lengths.max() + 1):
            if not (active := passage_lengths >= step).all():
                state = (rows, positions, passage_lengths, sources, lengths)
                rows, positions, passage_lengths, sources, lengths = (
                    values[active] for values in state
                )
            runs = self._run_of(rows)
            run_offsets = rows - self.run_starts[runs]
            rows = self._run_targets[runs] + run_offsets
            positions = positions - 1
            sources = sources - 1
            lengths = lengths + 1
            run_heads = np.flatnonzero(run_offsets == 0)
            sources[run_heads] = self._sample_before[runs[run_heads]] - 1
            lengths[run_heads] = self._common_length(
                positions[run_heads], sources[run_heads], step
            )
            yield positions, sources, lengths
