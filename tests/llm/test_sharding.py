"""Test exact shard sizes and the distributions that make the shuffle uniform."""

from collections import Counter
from math import comb
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from taplake.llm import corpus, queries, sharding
from tests.llm.samples import (
    make_edge_case_rows,
    documents,
    sort_rows,
    with_conflicting_columns,
)


def draws(spark, n_successes, n_failures, n_draws, n_samples):
    count_cols = (
        F.lit(count).cast("bigint") for count in (n_successes, n_failures, n_draws)
    )
    samples_df = spark.range(n_samples).select(
        sharding.sample_hypergeometric(*count_cols, F.col("id"))
    )
    return samples_df.toArrow().column(0).to_numpy()


def assert_contiguous_slots(assignments, n_rows, n_shards):
    shard_sizes = [
        n_rows // n_shards + (shard < n_rows % n_shards) for shard in range(n_shards)
    ]
    assert sorted(assignments) == [
        (shard, slot) for shard, size in enumerate(shard_sizes) for slot in range(size)
    ]


@pytest.mark.parametrize(
    "marked, others, taken", [(5, 9, 6), (7, 2, 6), (0, 4, 2), (3, 3, 6)]
)
def test_samples_follow_hypergeometric_distribution(spark, marked, others, taken):
    observed = Counter(draws(spark, marked, others, taken, 40_000))
    for count in range(taken + 1):
        probability = (
            comb(marked, count)
            * comb(others, taken - count)
            / comb(marked + others, taken)
        )
        assert (
            abs(observed[count] / 40_000 - probability)
            <= 4 * (probability * (1 - probability) / 40_000) ** 0.5
        )


def test_samples_from_trillion_rows_have_expected_mean_and_stddev(spark):
    samples = draws(spark, 10**7, 10**12 - 10**7, 10**9, 1000)
    assert samples.mean() == pytest.approx(10_000, abs=13)
    assert samples.std() == pytest.approx(100, rel=0.1)


def test_communication_matrix_has_exact_row_and_column_sums(spark):
    partition_sizes = [0, 700, 3, 0, 297]
    cell_sizes = [250, 0, 1, 749]
    matrix = np.zeros((5, 4), int)
    for partition, cell, count in sharding.sample_communication_matrix(
        spark, partition_sizes, cell_sizes, 1
    ).collect():
        matrix[partition, cell] = count
    assert (list(matrix.sum(axis=1)), list(matrix.sum(axis=0))) == (
        partition_sizes,
        cell_sizes,
    )


def test_shuffle_is_independent_of_input_position_and_deterministic_per_seed(spark):
    input_df = spark.range(0, 15_000, 1, 1).union(spark.range(15_000, 20_000, 1, 4))

    def get_shuffled_positions(seed):
        sharded_pdf = (
            sharding.shuffle_into_shards(input_df, 4, seed, tasks=12)
            .toPandas()
            .sort_values("id")
        )
        assert_contiguous_slots(zip(sharded_pdf.shard, sharded_pdf.slot), 20_000, 4)
        return (sharded_pdf.shard * 5000 + sharded_pdf.slot).to_numpy()

    positions = get_shuffled_positions(1)
    histogram = np.histogram2d(np.arange(20_000), positions, bins=20)[0]
    # Two-sided chi-square test with 361 degrees of freedom: overly even counts are also non-random.
    assert 260 < ((histogram - 50) ** 2 / 50).sum() < 470
    assert (positions == get_shuffled_positions(1)).all() and (
        positions != get_shuffled_positions(2)
    ).mean() > 0.99


def test_write_shards_preserves_edge_case_rows_and_extra_columns(spark, tmp_path):
    docs = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    sharding.write_shards(
        sharding.shuffle_into_shards(docs, 40), str(tmp_path / "shards")
    )
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert sorted(written_df.columns) == sorted(docs.columns)
    assert sort_rows(
        written_df.select("doc_id", "text", "lang").collect()
    ) == sort_rows(make_edge_case_rows())
    assert_contiguous_slots(
        map(tuple, written_df.select("shard", "slot").collect()),
        len(make_edge_case_rows()),
        40,
    )


def test_empty_input(spark):
    assert sharding.shuffle_into_shards(documents(spark, []), 3).collect() == []


def test_query_assigns_each_document_exactly_once(spark, small_tables):
    rows = queries.shuffled_shards(spark, small_tables).collect()
    texts_by_id = {
        d.doc_id: (d.text or "").encode()
        for d in corpus.documents(spark, small_tables).collect()
    }
    expected = [
        (doc_id, len(text) + 16, crc32(text), "rows")
        for doc_id, text in texts_by_id.items()
    ]
    assert sort_rows(row[:4] for row in rows) == sort_rows(expected)
    assert_contiguous_slots(
        [(row.shard, row.slot) for row in rows], len(texts_by_id), 40
    )


def test_shard_files_contain_full_documents_and_match_query_output(spark, small_tables):
    docs = corpus.documents(spark, small_tables)
    summary_df = queries.shuffled_shards(spark, small_tables)
    (output_dir,) = {path.partition("/shard=")[0] for path in summary_df.inputFiles()}
    written_df = spark.read.parquet(output_dir)
    assert sort_rows(written_df.select(*docs.columns).collect()) == sort_rows(
        docs.collect()
    )
    assignment_cols = ("doc_id", "shard", "slot")
    assert sort_rows(written_df.select(*assignment_cols).collect()) == sort_rows(
        summary_df.select(*assignment_cols).collect()
    )


def test_query_handles_empty_input(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert queries.shuffled_shards(spark, str(tmp_path)).collect() == []
