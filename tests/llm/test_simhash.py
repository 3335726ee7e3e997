"""Test fingerprints against Spark's XXH64 and pigeonring search against all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from taplake.llm import queries, simhash
from tests.llm.samples import (
    make_edge_case_rows,
    documents,
    sort_rows,
    generate_text,
    with_conflicting_columns,
)


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components


def find_near_duplicate_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


@pytest.mark.parametrize(
    "text, shingles",
    [
        ("A b\tC\n\nd É b c d", ["a b c", "b c d", "c d É", "d É b", "É b c", "b c d"]),
        (" Two\x0bwords here ", ["two words here"]),
        (" \n", []),
        (None, []),
    ],
)
def test_fingerprint_is_bitwise_majority_of_shingle_hashes(spark, text, shingles):
    hash_cols = [F.xxhash64(F.lit(shingle)) for shingle in shingles]
    fingerprint, *hashes = (
        documents(spark, [(1, text)])
        .select(simhash.fingerprint("text"), *hash_cols)
        .first()
    )
    for bit in range(64):
        assert fingerprint >> bit & 1 == (
            2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
        )


@pytest.mark.parametrize("distance", range(4))
def test_probes_cover_all_differences_within_hamming_distance(distance):
    xor_masks = [
        sum(1 << bit for bit in bits) for bits in combinations(range(64), distance)
    ]
    xor_masks = np.array(xor_masks, np.uint64)
    covered = False
    for probe in simhash.build_ring_probes(0, distance):
        passes_probe = xor_masks & np.uint64(probe.shared) == 0
        for length, chain in enumerate(probe.chains, 1):
            threshold = length * distance / len(probe.chains)
            passes_probe &= np.bitwise_count(xor_masks & np.uint64(chain)) <= threshold
        covered |= passes_probe
    assert covered.all()


@pytest.mark.parametrize("distance, max_bucket", [(3, 1024), (3, 16), (5, 64)])
def test_connected_components_match_brute_force(spark, distance, max_bucket):
    rng = random.Random(5)
    centres = [rng.getrandbits(64) for _ in range(2)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(2, 5)))
        for _ in range(900)
    )
    fingerprints = {(rng.choice(centres) ^ mask) - 2**63 for mask in flip_masks}
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint bigint"
    )
    edges = simhash.find_near_duplicate_edges(
        fingerprints_df, distance, max_bucket
    ).collect()
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, distance)
    )


def test_query_uses_min_doc_id_as_component_id(spark, tmp_path):
    texts = [
        f"{generate_text(n % 7, 300)} {generate_text(n, n % 9)}" for n in range(200)
    ]
    documents(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    rows = queries.simhash_groups(spark, str(tmp_path)).collect()
    fingerprints = {row.doc_id: int(row.fingerprint, 16) for row in rows}
    components = find_connected_components(
        fingerprints.values(), find_near_duplicate_pairs(set(fingerprints.values()), 3)
    )
    assert any(len(members) > 1 for members in components.values())
    for row in rows:
        members = components[fingerprints[row.doc_id]]
        assert row.fingerprint == f"{fingerprints[row.doc_id]:016x}"
        assert row.component_id == min(
            doc_id for doc_id, value in fingerprints.items() if value in members
        )


def test_keeps_one_row_per_component_with_edge_cases(spark):
    near_duplicate = (20, generate_text(10, 70_000) + " and more", "en")
    docs = with_conflicting_columns(
        documents(spark, [*make_edge_case_rows(), near_duplicate])
    )
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = [make_edge_case_rows()[n] for n in (0, 3, 4, 5, 8, 9, 10, 13, 14, 15)]
    assert sort_rows(
        deduplicated_df.select("doc_id", "text", "lang").collect()
    ) == sort_rows(expected)


def test_empty_input(spark):
    assert simhash.drop_near_duplicates(documents(spark, [])).collect() == []
