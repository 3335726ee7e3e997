"""Tests that compare approximate aggregates with exact values."""

import pytest
from pyspark.sql import functions as F

from taplake.plans import sketches
from taplake.reports.extraction import estimate_latency_quantiles
from tests.comparison import collect_sorted_rows
from tests.made_up import day


def snapshot(spark, day_no, start_id, end_id, country=" Norland"):
    return spark.range(start_id, end_id).select(
        F.lit(day(day_no)).alias("snapshot_date"),
        F.nullif(F.col("id").cast("string"), F.lit("-1")).alias("id"),
        F.lit(country).alias("country"),
    )


def test_distinct_estimates_use_stored_sketches_and_ignore_duplicates(spark, lake):
    first_day_df = snapshot(spark, 1, 0, 100_000).union(
        snapshot(spark, 1, -1, 3, country=" ")
    )
    sketches.store_sketches(
        lake, first_day_df.union(snapshot(spark, 7, 50_000, 150_000))
    )
    sketches.store_sketches(lake, snapshot(spark, 8, 140_000, 200_000))
    estimates = collect_sorted_rows(sketches.estimate_distinct(lake))
    assert {row[:2]: row[2:] for row in estimates} == {
        (day(1), None): (3, 3, 3),
        (day(1), "Norland"): pytest.approx((100_000, 100_000, 100_000), rel=0.05),
        (day(7), "Norland"): pytest.approx((100_000, 150_000, 150_000), rel=0.05),
        (day(8), "Norland"): pytest.approx((60_000, 150_000, 200_000), rel=0.05),
    }
    sketches.store_sketches(lake, first_day_df.union(first_day_df).repartition(5))
    assert collect_sorted_rows(sketches.estimate_distinct(lake)) == estimates


def test_latency_quantiles_are_within_rank_error_bound(spark):
    request_count = 50_000
    pages_df = spark.range(request_count + 10).select(
        F.col("id").alias("feed_id"),
        F.lit(day(1)).alias("run_date"),
        F.lit(1).alias("attempt_no"),
        F.lit(1).alias("page_no"),
        F.lit(None).cast("int").alias("http_status"),
        F.when(F.col("id") < request_count, F.col("id") + 1)
        .cast("int")
        .alias("elapsed_ms"),
    )
    (row,) = estimate_latency_quantiles(
        pages_df.union(pages_df.filter("elapsed_ms < 9000"))
    ).collect()
    assert row.request_count == request_count
    expected = [quantile * request_count for quantile in (0.5, 0.95, 0.99)]
    assert row[3:] == pytest.approx(expected, abs=0.002 * request_count + 1)
