"""Near-duplicate document detection using SimHash and the pigeonring principle.

The bits of a fingerprint are laid out as a ring of m segments. If two fingerprints differ in at
most d bits, there is a starting segment from which every chain of l consecutive segments contains
at most l * d / m differing bits (Qin and Xiao, "Pigeonring: a principle for faster thresholded
similarity search", 2018). With m = d + 2, such a chain starts with a matching segment and reaches
another within half the ring. Fingerprints are bucketed by those two segments, and a candidate pair
gets the full Hamming distance check only if every longer chain is also within its threshold.

Oversized buckets are split recursively on the bits their members do not yet share. Those bits
are exhausted after a few levels, so bucket sizes are bounded without losing any matches.
"""

import operator
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import accumulate, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from taplake.functions.binding import array_literal
from taplake.llm.arrays import lengths_to_offsets, iter_batch_slices
from taplake.llm.corpus import document_key_columns, document_join_condition
from taplake.operators.components import lowest_connected, with_component
from taplake.operators.skew import null_safe_join, with_group_aggregates
from taplake.workspace import materialize, stage

MAX_BUCKET_SIZE = 1024
SEED = 42
_MEMBERS_PER_BATCH = 1 << 15


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a 64-bit SimHash as the bitwise majority of the word shingles' XXH64 hashes.

    Words are split on ASCII whitespace and A-Z is lowercased. Text with fewer than
    ``shingle_words`` words is a single shingle. Null or blank text has fingerprint zero.
    """

    def compute_simhash(content: bytes | None) -> bytes:
        words = (content or b"").lower().split()
        shingles = zip(
            *(words[start:] for start in range(min(shingle_words, len(words))))
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), "<u8"
        )
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        return np.packbits(bit_counts > len(hashes) // 2).tobytes()

    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.frombuffer(
                b"".join(compute_simhash(text.as_py()) for text in texts), "<i8"
            )
        )

    content = (F.col(text) if isinstance(text, str) else text).cast("binary")
    return F.arrow_udf(fingerprints, "bigint")(content)


class Probe(NamedTuple):
    """Bitmasks for the bucket key (``shared``) and for each chain of segments (``chains``)."""

    shared: int
    chains: tuple[int, ...]


def build_ring_probes(shared_mask: int, max_distance: int) -> list[Probe]:
    """Build probes that find all near-duplicates among fingerprints agreeing on ``shared_mask``."""
    free_bits = [1 << bit for bit in range(64) if not shared_mask >> bit & 1]
    num_segments = max_distance + 2
    bounds = [len(free_bits) * i // num_segments for i in range(num_segments + 1)]
    segments = [sum(free_bits[start:stop]) for start, stop in zip(bounds, bounds[1:])]
    rings = (segments[start:] + segments[:start] for start in range(num_segments))
    return [
        Probe(
            shared_mask | ring[0] | second_segment,
            tuple(accumulate(ring, operator.or_)),
        )
        for ring in rings
        for second_segment in ring[1 : num_segments // 2 + 1]
    ]


def _build_bounded_buckets(
    fingerprints: DataFrame, max_distance: int, max_bucket_size: int
) -> tuple[DataFrame, list[Probe]]:
    """Return buckets of at most ``max_bucket_size`` members, and the list ``probe`` indexes into."""
    probes = [Probe(0, (0,) * (max_distance + 2))]
    to_split = [0]
    bounded_dfs = []
    members = fingerprints.select("fingerprint", F.lit(0).alias("probe"))
    while to_split:
        children = [[] for _ in probes]
        for parent in sorted(to_split):
            for probe in build_ring_probes(probes[parent].shared, max_distance):
                mask = int(np.uint64(probe.shared).view(np.int64))
                children[parent].append({"probe": len(probes), "mask": mask})
                probes.append(probe)
        child_probes = array_literal(
            children, "array<array<struct<probe: int, mask: bigint>>>"
        )
        members = members.select(
            "fingerprint", F.inline(child_probes[F.col("probe")])
        ).select(
            "probe",
            F.col("fingerprint").bitwiseAND(F.col("mask")).alias("key"),
            "fingerprint",
        )
        sizes = members.groupBy("probe", "key").count()
        oversized = stage(
            sizes.filter(F.col("count") > max_bucket_size).drop("count"), "crowded"
        )
        bounded_dfs.append(members.join(oversized, ["probe", "key"], "left_anti"))
        members = members.join(oversized, ["probe", "key"], "left_semi")
        to_split = oversized.agg(F.collect_set("probe")).first()[0]
    grouped = reduce(DataFrame.unionByName, bounded_dfs).groupBy("probe", "key")
    buckets = grouped.agg(F.collect_list("fingerprint").alias("members"))
    return buckets.filter(F.size("members") > 1).drop("key"), probes


def _find_bucket_edges(
    buckets: pa.RecordBatch, chains: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Return a spanning forest of the near-duplicate pairs in the buckets."""
    members = buckets["members"].flatten().to_numpy().view(np.uint64)
    sizes = buckets["members"].value_lengths().to_numpy()
    probe, end = (
        np.repeat(v, sizes)
        for v in (buckets["probe"].to_numpy(), lengths_to_offsets(sizes)[1:])
    )
    nodes, node_ids = np.unique(members, return_inverse=True)
    num_segments = chains.shape[1]
    left_indices = np.arange(len(members))
    sources = []
    targets = []
    for offset in range(1, sizes.max()):
        candidates = left_indices = left_indices[
            left_indices + offset < end[left_indices]
        ]
        diff_bits = members[candidates] ^ members[candidates + offset]
        for length in range(2, num_segments):
            chain_distance = np.bitwise_count(
                diff_bits & chains[probe[candidates], length - 1]
            )
            within_threshold = chain_distance <= length * max_distance // num_segments
            candidates = candidates[within_threshold]
            diff_bits = diff_bits[within_threshold]
        candidates = candidates[np.bitwise_count(diff_bits) <= max_distance]
        sources.append(node_ids[candidates])
        targets.append(node_ids[candidates + offset])
    nodes = nodes.view(np.int64)
    roots = nodes[
        lowest_connected(np.concatenate(sources), np.concatenate(targets), len(nodes))
    ]
    return pa.record_batch({"source": nodes, "target": roots}).filter(nodes != roots)


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    max_distance: int = 3,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return edges (``source``, ``target``) between distinct fingerprints.

    The edges form the same connected components as the full set of near-duplicate pairs.
    """
    buckets, probes = _build_bounded_buckets(
        fingerprints, max_distance, max_bucket_size
    )
    chains = np.array([probe.chains for probe in probes], np.uint64)

    def find_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_batch_slices(
                batch["members"].value_lengths().to_numpy(), _MEMBERS_PER_BATCH
            ):
                yield _find_bucket_edges(batch[chunk], chains, max_distance)

    return buckets.mapInArrow(find_edges, "source bigint, target bigint")


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Group documents into connected components of fingerprints within ``max_distance`` bits.

    Returns one row per input row with ``doc_id``, ``text_hash``, ``fingerprint``,
    ``component_id`` (the lowest id in the group) and ``is_first`` (whether the row ranks first in
    the group). Null ids sort last, ties are broken by lowest text hash, and duplicate rows get
    identical results. Null and blank texts share fingerprint zero, and long texts are not
    truncated. Other columns are ignored. Empty input gives empty output.
    """
    if max_bucket_size < 2 ** (max_distance + 1):
        raise ValueError(
            f"buckets cannot be split below {2 ** (max_distance + 1)} members"
        )
    fingerprint_col = fingerprint("text", shingle_words).alias("fingerprint")
    hashed_docs = materialize(docs.select(*document_key_columns(), fingerprint_col))
    sort_key = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "text_hash")
    distinct = materialize(
        hashed_docs.groupBy("fingerprint").agg(F.min(sort_key).alias("lowest"))
    )
    components = with_component(
        distinct,
        "fingerprint",
        find_near_duplicate_edges(distinct, max_distance, max_bucket_size),
    )
    groups = with_group_aggregates(components, ["component"], first=F.min("lowest"))
    return null_safe_join(
        hashed_docs, groups.select("fingerprint", "first"), ["fingerprint"]
    ).select(
        *hashed_docs.columns,
        F.col("first.doc_id").alias("component_id"),
        (sort_key == F.col("first")).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the first row of each ``group_near_duplicates`` group, with all its columns.

    Among rows with the same id and text, the one whose JSON representation sorts first is kept.
    """
    groups = group_near_duplicates(docs, shingle_words, max_distance)
    key_counts = groups.groupBy("doc_id", "text_hash", "is_first").count()
    duplicate_keys = stage(
        key_counts.filter(~F.col("is_first") | (F.col("count") > 1)), "near-duplicates"
    )
    unique_docs = docs.join(
        duplicate_keys, document_join_condition(docs, duplicate_keys), "left_anti"
    )

    tied_keys = stage(duplicate_keys.filter("is_first"), "repeated-rows")
    tied_docs = docs.join(
        tied_keys, document_join_condition(docs, tied_keys), "left_semi"
    )
    keyed = tied_docs.select(*document_key_columns(), F.struct("*").alias("row"))
    deduplicated = keyed.groupBy("doc_id", "text_hash").agg(
        F.min_by("row", F.to_json("row")).alias("row")
    )
    return unique_docs.union(deduplicated.select("row.*"))
