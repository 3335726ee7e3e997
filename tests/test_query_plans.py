"""Tests for the physical plan properties that the jobs rely on to scale."""

import re

import pytest
from pyspark.sql import functions as F

from taplake.cli import discover_queries
from taplake.feed import LISTINGS
from taplake.models.imputation import predict_points, predict_states, predict_types
from taplake.operators import paging, skew
from taplake.operators.conform import curate_payloads
from taplake.operators.counts import grouped_count
from taplake.operators.skew import top_k, with_group_aggregates
from taplake.session import temporary_settings
from taplake.sources import tables
from taplake.workspace import materialize
from tests.comparison import collect_sorted_rows
from tests.made_up import make_dataframe, listing


def plan_of(rows) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


def get_scanned_columns(rows) -> set[str]:
    schemas = re.findall(r"ReadSchema: struct<(.*)", plan_of(rows))
    return {name for schema in schemas for name in re.findall(r"(\w+):", schema)}


def test_curation_parses_json_once_without_shuffle_or_python_udfs(spark, small_tables):
    plan = plan_of(
        curate_payloads(tables.bronze_records(spark, small_tables), LISTINGS)
    )
    assert plan.count("from_json") == 1
    assert not re.search("Exchange|Python|Arrow", plan)


def test_gold_and_location_reads_prune_columns_and_partitions(spark, lake):
    lake.primary.replace(
        LISTINGS.silver, make_dataframe(spark, "silver_listings", [listing("a")])
    )
    counts = grouped_count(lake.read(LISTINGS.silver), LISTINGS)
    assert get_scanned_columns(counts) == {"id", "brewery_type"}
    assert plan_of(counts).count("Exchange") == 1 and "partial_count" in plan_of(counts)
    location_plan = plan_of(
        lake.read(LISTINGS.silver).filter("country = 'Norland' AND state = 'East'")
    )
    assert re.search(r"PartitionFilters: \[[^\]]*Norland[^\]]*East", location_plan)


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("volume_anomalies", "snapshot_date country"),
        ("state_growth_trend", "snapshot_date id country state"),
        ("type_transitions", "snapshot_date id row_no brewery_type"),
        ("geo_grid_density", "brewery_type longitude latitude"),
    ],
)
def test_reports_scan_only_required_columns(
    spark, small_tables, monkeypatch, name, columns
):
    monkeypatch.setattr(type(spark.range(0)), "checkpoint", lambda rows: rows)
    assert get_scanned_columns(discover_queries()[name](spark, small_tables)) == set(
        columns.split()
    )


def test_attempts_are_filtered_before_response_bodies_are_sorted(spark, small_tables):
    pages = tables.api_pages(spark, small_tables)
    blocks = materialize(paging.summarize_page_blocks(paging.classify_pages(pages)))
    plan = plan_of(
        paging.read_pages(pages, paging.filter_last_successful_attempts(blocks))
    )
    assert plan.rindex("first(body") < plan.index("Join")


def test_top_k_limits_each_group_before_shuffle(spark):
    df = spark.range(10).withColumn("key", F.col("id") > 3)
    plan = plan_of(top_k(df, ["key"], ["id"], 3))
    assert re.search("Exchange.*WindowGroupLimit.*Partial", plan, re.DOTALL)


def test_group_aggregates_use_aqe_skew_join_for_hot_key(spark):
    large_table_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "64",
    }
    skewed_key = F.when(F.col("id") % 3 > 0, F.col("id"))
    with temporary_settings(spark, large_table_settings):
        result_df = with_group_aggregates(
            spark.range(30_000).withColumn("key", skewed_key),
            ["key"],
            size=F.count("*"),
        )
        assert sum(row.size == 10_000 for row in result_df.collect()) == 10_000
    assert "skew=true" in plan_of(result_df)


@pytest.mark.parametrize("predict", [predict_types, predict_states, predict_points])
def test_imputation_bypasses_sort_merge_join_for_hot_keys(spark, predict):
    def count_sort_merge_rows(node) -> int:
        is_sort_merge_join = node.nodeName() == "SortMergeJoin"
        output_rows = (
            node.metrics().apply("numOutputRows").value() if is_sort_merge_join else 0
        )
        children = node.children()
        return output_rows + sum(
            count_sort_merge_rows(children.apply(n)) for n in range(children.size())
        )

    large_table_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    listings = make_dataframe(
        spark, "silver_listings", [listing(str(n)) for n in range(100)]
    )
    with temporary_settings(spark, large_table_settings):
        predictions = predict(listings)
        assert len(predictions.collect()) == 100
    assert count_sort_merge_rows(predictions._jdf.queryExecution().executedPlan()) == 0


@pytest.mark.parametrize("common_keys", [1, 5, 1000])
def test_skew_safe_left_join_handles_hot_and_rare_keys(spark, monkeypatch, common_keys):
    monkeypatch.setattr(skew, "_MAX_COMMON_KEYS", common_keys)
    keys = ["common", "common, unknown", None] * 10 + ["rare", "rare", "rare, unknown"]
    values = {"common": 1, None: 2, "rare": 3, "unused": 4}
    df = spark.createDataFrame([(key,) for key in keys], "key string")
    lookup_df = spark.createDataFrame(list(values.items()), "key string, value int")
    expected_df = spark.createDataFrame(
        [(key, values.get(key)) for key in keys], lookup_df.schema
    )
    assert collect_sorted_rows(
        skew.skew_safe_left_join(df, lookup_df, ["key"])
    ) == collect_sorted_rows(expected_df)
