"""Check graph, similarity and ranking operators against brute-force results."""

import random
from fractions import Fraction
from itertools import combinations, pairwise

import pytest
from pyspark.sql import functions as F

from taplake.operators.components import connected_components
from taplake.operators.similarity import find_similar_pairs
from taplake.operators.skew import most_frequent_value, exact_medians
from taplake.session import temporary_settings
from tests.comparison import collect_sorted_rows


def test_connected_components_are_merged_across_tasks(spark):
    rng = random.Random(2)
    nodes = [f"n{number}" for number in rng.sample(range(10_000), 1500)]
    chain = nodes[:900]
    star = nodes[900:1400]
    pairs = list(zip(nodes[1400::2], nodes[1401::2]))
    edges = [*pairwise(chain), *((star[7], node) for node in star), *pairs, *pairs]
    rng.shuffle(edges)
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}
    ):
        edges = spark.createDataFrame(edges, "source string, target string")
        labels = connected_components(edges, links_per_task=200)
        components = labels.groupBy("component").agg(F.collect_list("node")).collect()
    assert sorted(sorted(row[1]) for row in components) == sorted(
        map(sorted, [chain, star, *pairs])
    )


@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(7, 10)])
def test_similarity_join_matches_brute_force_jaccard(spark, threshold):
    rng = random.Random(4)
    token_sets = [
        (
            set_no,
            rng.choice([None, "town"]),
            rng.sample("abcdefghijklmn", rng.randrange(1, 12)),
        )
        for set_no in range(300)
    ]
    expected = {
        (a, b): len(set(x) & set(y)) / len(set(x) | set(y))
        for (a, place_a, x), (b, place_b, y) in combinations(token_sets, 2)
        if place_a == place_b
        and Fraction(len(set(x) & set(y)), len(set(x) | set(y))) >= threshold
    }
    df = spark.createDataFrame(
        token_sets, "set_no long, place string, tokens array<string>"
    )
    actual = find_similar_pairs(df, ["place"], threshold, tile_size=16).collect()
    assert len(actual) == len(expected)
    assert {
        tuple(sorted([a.set_no, b.set_no])): similarity for a, b, similarity in actual
    } == expected


def test_medians_are_exact_for_groups_larger_than_quantile_sketch(spark):
    sizes = {None: 400_001, "even": 100_000, "one": 1, "two": 2, "five": 5}
    groups = spark.createDataFrame(list(sizes.items()), "key string, size int")
    values = groups.select(
        "key", F.explode(F.sequence(F.lit(1), "size")).alias("value")
    )
    actual = exact_medians(values.repartition(8), ["key"], "value").collect()
    assert {row.key: (row.n, row.median) for row in actual} == {
        key: (size, (size + 1) // 2) for key, size in sizes.items()
    }


def test_most_frequent_value_breaks_ties_by_code_point_and_ignores_nulls(spark):
    counts_df = spark.createDataFrame(
        [(None, 9), ("𝒜", 2), ("ｚ", 2), ("a", 1)], "v string, n long"
    )
    assert collect_sorted_rows(counts_df.agg(most_frequent_value("v", "n"))) == [
        ("ｚ",)
    ]
