"""Tests for jobs that modify stored tables in place. Every job must be idempotent."""

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from taplake.errors import CountMismatchError, IncompleteTableError
from taplake.feed import LISTINGS
from taplake.operators.conform import curate_payloads
from taplake.operators.counts import apply_count_changes, grouped_count
from taplake.operators.versions import build_history
from taplake.plans import compaction, gold, history, quarantine, upsert
from taplake.queries.silver import silver_compaction
from taplake.sources import tables
from taplake.sources.lake import Lake, Table
from tests.comparison import collect_sorted_rows
from tests.made_up import day, make_dataframe, listing, records
from tests.test_query_plans import plan_of

FRAGMENTED_TABLE = Table(
    "fragmented",
    StructType().add("state", StringType()).add("n", LongType()),
    ("state",),
)


def list_data_files(lake, table):
    return sorted(Path(lake.location(table)).rglob("part-*"))


def test_upsert_moves_inserts_and_preserves_rows_across_replayed_batches(spark, lake):
    existing_rows = [
        listing("moves", state="Old"),
        listing("moves"),
        *[listing("stays")] * 2,
        listing(""),
    ]
    lake.replace(
        LISTINGS.silver, make_dataframe(spark, "silver_listings", existing_rows)
    )
    older = records(day(1), {"id": "moves", "state": "Between"}, first_no=9)
    newer = records(
        day(2), {"id": "moves", "state": "New"}, {"id": "new"}, {"state": "No id"}
    )
    for batch in (older + newer, newer, older):
        upsert.upsert(lake, LISTINGS, make_dataframe(spark, "bronze_records", batch))
        merged_df = lake.copies()[1].read(upsert.merged_silver_table(LISTINGS))
        assert collect_sorted_rows(merged_df.select("id", "state", "source_date")) == [
            ("", "East", None),
            ("moves", "New", day(2)),
            ("new", None, day(2)),
            *[("stays", "East", None)] * 2,
        ]
    old_partition_files = [
        path
        for path in list_data_files(lake, LISTINGS.silver)
        if "state=Old" in str(path)
    ]
    assert sum(pq.read_metadata(path).num_rows for path in old_partition_files) == 0


def test_upsert_rewrites_only_affected_partitions_and_syncs_stale_root(spark, lake):
    existing_rows = [listing("moves"), listing("stays"), listing("far", state="Far")]
    lake.replace(
        LISTINGS.silver, make_dataframe(spark, "silver_listings", existing_rows)
    )
    unaffected_files = [
        path
        for path in list_data_files(lake, LISTINGS.silver)
        if "state=Far" in str(path)
    ]
    update_df = make_dataframe(
        spark, "bronze_records", records(day(1), {"id": "moves", "country": "Norland"})
    )
    upsert.upsert(lake.primary, LISTINGS, update_df)
    upsert.upsert(lake, LISTINGS, update_df)
    assert unaffected_files[0] in list_data_files(lake, LISTINGS.silver)
    for replica in lake.copies():
        merged_df = replica.read(LISTINGS.silver).select("id", "state")
        assert collect_sorted_rows(merged_df) == [
            ("far", "Far"),
            ("moves", None),
            ("stays", "East"),
        ]


def make_state_update(spark, state, snapshot_date):
    payload = {"id": "moves", "country": "Norland", "state": state}
    return make_dataframe(spark, "bronze_records", records(snapshot_date, payload))


def test_emptying_partition_preserves_files_in_other_partitions(
    spark, lake, monkeypatch
):
    monkeypatch.setattr(upsert, "FOLDERS_PER_WRITE", 1)
    existing_rows = [
        listing("moves", state="Old"),
        listing("stays"),
        listing("far", state="Far"),
    ]
    lake.primary.replace(
        LISTINGS.silver, make_dataframe(spark, "silver_listings", existing_rows)
    )
    (unaffected_file,) = (
        path
        for path in list_data_files(lake, LISTINGS.silver)
        if "state=Far" in str(path)
    )
    upsert.upsert(lake.primary, LISTINGS, make_state_update(spark, "East", day(1)))
    assert unaffected_file in list_data_files(lake, LISTINGS.silver)
    merged_df = lake.read(LISTINGS.silver).select("id", "state")
    assert collect_sorted_rows(merged_df) == [
        ("far", "Far"),
        ("moves", "East"),
        ("stays", "East"),
    ]


def test_upsert_ignores_stale_record_after_compaction(spark, lake):
    lake = lake.primary
    lake.replace(
        LISTINGS.silver,
        make_dataframe(spark, "silver_listings", [listing("stays")] * 2),
    )
    upsert.upsert(lake, LISTINGS, make_state_update(spark, "East", day(5)))
    compaction.compact(lake, LISTINGS.silver, max_rows=1)
    assert len(list_data_files(lake, LISTINGS.silver)) == 3
    upsert.upsert(lake, LISTINGS, make_state_update(spark, "West", day(2)))
    assert collect_sorted_rows(
        lake.read(LISTINGS.silver).filter("id = 'moves'").select("state")
    ) == [("East",)]


def test_gold_aggregation_fails_until_interrupted_upsert_completes_on_all_roots(
    spark, lake, monkeypatch
):
    def assert_aggregation_fails(target_lake):
        with pytest.raises(IncompleteTableError):
            gold.aggregate(target_lake, LISTINGS)

    lake.replace(
        LISTINGS.silver, make_dataframe(spark, "silver_listings", [listing("moves")])
    )
    interrupted_batch = make_state_update(spark, "West", day(2))
    older_batch = make_state_update(spark, "South", day(1))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Lake, "empty_partition", lambda *_: 1 / 0)
        upsert.upsert(lake, LISTINGS, interrupted_batch)
    assert_aggregation_fails(lake.primary)

    upsert.upsert(lake.primary, LISTINGS, interrupted_batch)
    upsert.upsert(lake, LISTINGS, older_batch)
    assert_aggregation_fails(lake)

    upsert.upsert(lake, LISTINGS, interrupted_batch)
    gold.aggregate(lake, LISTINGS)
    assert collect_sorted_rows(lake.read(LISTINGS.gold)) == [("Norland", "West", "", 1)]


def test_snapshot_without_ids_closes_versions_but_missing_snapshot_does_not(
    spark, lake
):
    rows = [
        {"row_no": n, "snapshot_date": day(n), "id": id}
        for n, id in enumerate(["a", "", "a"])
    ]
    snapshots = make_dataframe(spark, "listing_snapshots", rows)

    def merge_and_collect(day_no):
        history.merge_day(lake.primary, snapshots, day(day_no))
        return collect_sorted_rows(
            lake.read(history.HISTORY).select("version_no", "valid_from", "valid_to")
        )

    assert merge_and_collect(0) == [(1, day(0), None)]
    assert merge_and_collect(1) == [(1, day(0), day(1))]
    assert (
        merge_and_collect(2)
        == merge_and_collect(3)
        == [(1, day(0), day(1)), (2, day(2), None)]
    )


def test_incremental_history_merge_matches_full_rebuild(spark, lake, awkward_tables):
    snapshots = tables.listing_snapshots(spark, awkward_tables)
    lake = lake.primary
    history.rebuild(lake, snapshots.filter(F.col("snapshot_date") < day(10)))
    history.merge_day(lake, snapshots, day(10))
    without_late_rows = snapshots.filter(F.col("name").isNotNull())
    history.merge_day(lake, without_late_rows, day(14))
    history.merge_day(lake, snapshots, day(14))
    assert collect_sorted_rows(lake.read(history.HISTORY)) == collect_sorted_rows(
        build_history(snapshots, history.TRACKED_COLUMNS)
    )
    with pytest.raises(ValueError):
        history.merge_day(lake, snapshots, day(10))


def test_incremental_gold_update_matches_full_rebuild_and_is_idempotent(
    spark, lake, awkward_tables
):
    bronze_df = tables.bronze_records(spark, awkward_tables)
    gold.update_counts(
        lake, LISTINGS, bronze_df.filter(F.col("snapshot_date") == day(1))
    )
    latest_df = bronze_df.filter(F.col("snapshot_date") == day(5))
    changes = gold.update_counts(lake, LISTINGS, latest_df)
    assert {row.action for row in changes.collect()} == {"insert", "update", "delete"}

    gold_df = lake.read(LISTINGS.gold)
    expected = collect_sorted_rows(
        grouped_count(curate_payloads(latest_df, LISTINGS), LISTINGS)
    )
    assert (
        collect_sorted_rows(gold_df)
        == collect_sorted_rows(apply_count_changes(gold_df, changes, LISTINGS))
        == expected
    )


def test_backfill_fills_missing_dates_and_rebuilds_only_on_request(
    spark, lake, awkward_tables
):
    snapshots = tables.listing_snapshots(spark, awkward_tables)
    snapshots = snapshots.filter(F.col("snapshot_date") < day(4))
    table = LISTINGS.dated_gold
    gold.backfill(lake, LISTINGS, snapshots.filter(F.col("snapshot_date") == day(1)))
    first_day_files = list_data_files(lake, table)
    # Simulate an interrupted run: the second date is written to only one storage root.
    gold.backfill(
        lake.primary, LISTINGS, snapshots.filter(F.col("snapshot_date") == day(2))
    )

    assert gold.backfill(lake, LISTINGS, snapshots) == [day(2), day(3)]
    assert gold.backfill(lake, LISTINGS, snapshots, rebuild=[day(3)]) == [day(3)]
    assert list_data_files(lake, table.partition(day(1))) == first_day_files
    for replica in lake.copies():
        assert (
            replica.read(table).agg(F.sum("brewery_count")).first()[0]
            == snapshots.count()
        )


def test_every_record_is_either_accepted_or_quarantined(spark, lake, awkward_tables):
    bronze_df = tables.bronze_records(spark, awkward_tables)
    quarantine.split_records(lake, bronze_df)
    accepted = lake.read(quarantine.ACCEPTED).collect()
    rejected = lake.read(quarantine.REJECTED).collect()
    assert sorted(r.record_no for r in accepted + rejected) == sorted(
        r[0] for r in bronze_df.collect()
    )
    assert accepted and all(row.id and row.country for row in accepted)


@pytest.fixture
def fragments(spark, lake):
    rows = (
        [("big", n) for n in range(25)]
        + [("full", n) for n in range(10)]
        + [(None, 1)] * 4
    )
    lake.append(
        FRAGMENTED_TABLE,
        spark.createDataFrame(rows, FRAGMENTED_TABLE.schema).repartition(5),
    )
    lake.append(
        FRAGMENTED_TABLE, spark.createDataFrame([("tidy", 1)], FRAGMENTED_TABLE.schema)
    )
    return collect_sorted_rows(lake.read(FRAGMENTED_TABLE))


def test_compaction_minimizes_file_count_balances_sizes_and_preserves_rows(
    lake, fragments
):
    already_compact_files = [
        path
        for path in list_data_files(lake, FRAGMENTED_TABLE)
        if path.parent.name == "state=tidy"
    ]
    compaction.compact(lake, FRAGMENTED_TABLE, max_rows=10)
    for replica in lake.copies():
        assert collect_sorted_rows(replica.read(FRAGMENTED_TABLE)) == fragments
        size_counts = Counter(
            pq.read_metadata(path).num_rows
            for path in list_data_files(replica, FRAGMENTED_TABLE)
        )
        assert size_counts == {9: 1, 8: 2, 10: 1, 4: 1, 1: 1}
    compacted_files = list_data_files(lake, FRAGMENTED_TABLE)
    assert already_compact_files[0] in compacted_files
    compaction.compact(lake, FRAGMENTED_TABLE, max_rows=10)
    assert list_data_files(lake, FRAGMENTED_TABLE) == compacted_files


def test_compaction_keeps_original_files_on_row_count_mismatch(
    spark, lake, fragments, monkeypatch
):
    def drop_rows(df: DataFrame, *_) -> DataFrame:
        return df.filter(F.col("n") != 3)

    original_files = list_data_files(lake, FRAGMENTED_TABLE)
    monkeypatch.setattr(type(spark.range(0)), "repartitionById", drop_rows)
    with pytest.raises(CountMismatchError):
        compaction.compact(lake, FRAGMENTED_TABLE, max_rows=10)
    assert list_data_files(lake, FRAGMENTED_TABLE) == original_files


@pytest.mark.parametrize("dates_per_append", [2, 3])
def test_snapshots_are_appended_as_daily_files_without_shuffle_before_compaction(
    spark, tmp_path, monkeypatch, dates_per_append
):
    def spy_append(self, table, rows):
        plans.append(plan_of(rows))
        original_append(self, table, rows)

    def spy_compact(lake, table):
        for path in list_data_files(lake, table):
            dates = pq.ParquetFile(path).read()["snapshot_date"]
            files.append((path.parent.name, dates.to_pylist()))
        original_compact(lake, table)

    days = [day(1), day(2), day(3)]
    states = ["East", "West"]
    snapshot_rows = [
        {
            "row_no": n,
            "snapshot_date": days[n % 3],
            "country": "Norland",
            "state": states[n % 2],
        }
        for n in range(12)
    ]
    path = str(tmp_path / "listing_snapshots.parquet")
    make_dataframe(spark, "listing_snapshots", snapshot_rows).coalesce(1).write.parquet(
        path
    )
    original_append = Lake.append
    original_compact = compaction.compact
    plans = []
    files = []
    monkeypatch.setattr(Lake, "append", spy_append)
    monkeypatch.setattr(compaction, "compact", spy_compact)
    monkeypatch.setattr("taplake.queries.silver._DATES_PER_APPEND", dates_per_append)
    layout = silver_compaction(spark, str(tmp_path))
    assert collect_sorted_rows(layout) == [
        ("Norland", state, 6, 1, 6) for state in states
    ]
    assert sorted(files) == [
        (f"state={state}", [date, date]) for state in states for date in days
    ]
    assert plans and not any("Exchange" in plan for plan in plans)
