"""Streaming fault tolerance tests: out-of-order rows, restarts, and replayed micro-batches."""

import random
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from taplake.feed import LISTINGS
from taplake.queries import streams
from taplake.sources import tables
from taplake.streaming import bronze, monitors, serving, sinks
from taplake.streaming.runner import read_file_stream, replay
from taplake.streaming.sinks import BATCH
from tests.comparison import assert_matches_sql, collect_sorted_rows
from tests.made_up import (
    make_arrow_table,
    make_attempt_pages,
    make_edge_case_tables,
    day,
    make_dataframe,
    records,
)

# Each value is (source table, job factory, output table, SQL for the expected result).
JOBS = {
    "attempts": (
        "api_pages",
        bronze.assemble_attempts,
        bronze.COMMITTED_ATTEMPTS,
        streams.STREAM_BRONZE_INGEST_SQL,
    ),
    "first copies": (
        "bronze_records",
        bronze.drop_repeats,
        bronze.DISTINCT_RECORDS,
        streams.STREAM_DEDUP_RECORDS_SQL,
    ),
    "silver": (
        "bronze_records",
        lambda lake, stream_df: serving.curate_arrivals(lake, LISTINGS, stream_df),
        serving.streaming_silver_table(LISTINGS),
        streams.STREAM_SILVER_CURATE_SQL,
    ),
    "gold": (
        "listing_snapshots",
        lambda lake, stream_df: serving.count_arrivals(lake, LISTINGS, stream_df),
        serving.streaming_gold_table(LISTINGS),
        streams.STREAM_GOLD_COUNTS_SQL,
    ),
    "current listings": (
        "listing_snapshots",
        serving.track_current_listings,
        serving.CURRENT_LISTINGS,
        streams.STREAM_CURRENT_LISTINGS_SQL,
    ),
    "fetch health": (
        "api_pages",
        monitors.watch_fetches,
        monitors.FETCH_HEALTH,
        streams.STREAM_FETCH_HEALTH_SQL,
    ),
    "record quality": (
        "bronze_records",
        lambda lake, stream_df: monitors.watch_records(lake, LISTINGS, stream_df),
        monitors.RECORD_QUALITY,
        streams.STREAM_QUALITY_MONITOR_SQL,
    ),
}


def remove_checkpoint_commit(lake, batch_id):
    """Delete a batch's checkpoint commit to simulate a crash just after its output is written."""
    (commits_dir,) = Path(lake.roots[0], "progress").glob("*/commits")
    (commits_dir / str(batch_id)).unlink()
    (commits_dir / f".{batch_id}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("name", JOBS)
def test_job_tolerates_out_of_order_rows_restarts_and_crash(
    spark, lake, tmp_path, awkward_tables, name
):
    source, job_factory, table, expected_sql = JOBS[name]
    rows = make_edge_case_tables()[source]
    input_dir = tmp_path / "inbox"
    random.Random(3).shuffle(rows)
    input_dir.mkdir()
    schema = getattr(tables, source)(spark, awkward_tables).schema
    for batch_id in range(3):
        pq.write_table(
            make_arrow_table(source, rows[batch_id::3]),
            input_dir / f"{batch_id}.parquet",
        )
        job_factory(
            lake.primary, read_file_stream(spark, str(input_dir), schema)
        ).drain()
        if batch_id == 1:
            remove_checkpoint_commit(lake, batch_id)
    assert_matches_sql(
        lake.read(table).drop(BATCH, "digest"), expected_sql, awkward_tables
    )


def test_running_query_processes_new_files(spark, lake, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    stream_df = read_file_stream(spark, str(input_dir), tables.BRONZE_RECORDS_SCHEMA)
    query = serving.curate_arrivals(lake, LISTINGS, stream_df).start(
        every="100 milliseconds"
    )
    try:
        input_df = make_dataframe(spark, "bronze_records", records(day(1), {"id": "a"}))
        input_df.write.mode("append").parquet(str(input_dir))
        query.processAllAvailable()
    finally:
        query.stop()
    for replica in lake.copies():
        assert collect_sorted_rows(
            replica.read(serving.streaming_silver_table(LISTINGS)).select("id")
        ) == [("a",)]


def test_records_are_committed_only_after_attempt_completes(spark, lake):
    first_page, second_page, last_page = make_attempt_pages(1, 2, 0)
    commit = partial(bronze.commit_finished_attempts, lake.primary)
    commit(make_dataframe(spark, "api_pages", [last_page, second_page]), 0)
    assert lake.read_or_empty(bronze.ATTEMPT_RECORDS).isEmpty()
    commit(make_dataframe(spark, "api_pages", [first_page, second_page]), 1)
    stored_df = lake.read(bronze.ATTEMPT_RECORDS).selectExpr(
        "record_pos", "payload LIKE '%1-1-2-%'"
    )
    assert collect_sorted_rows(stored_df) == [(1, False), (2, True), (3, True)]


def test_current_listings_merge_is_idempotent(spark, lake, awkward_tables):
    snapshots_df = tables.listing_snapshots(spark, awkward_tables)
    serving.merge_current(lake, snapshots_df, 0)
    rows_before_replay = collect_sorted_rows(lake.read(serving.CURRENT_LISTINGS))
    serving.merge_current(lake, snapshots_df, 1)
    assert (
        collect_sorted_rows(lake.read(serving.CURRENT_LISTINGS)) == rows_before_replay
    )


@pytest.mark.parametrize(
    ("name", "add"),
    [
        ("current listings", serving.merge_current),
        ("fetch health", monitors.count_requests),
    ],
)
def test_only_compaction_rewrites_existing_files(
    spark, lake, awkward_tables, monkeypatch, name, add
):
    def list_data_files():
        return set(Path(lake.location(table)).rglob("part-*"))

    monkeypatch.setattr(sinks, "BATCHES_PER_COMPACTION", 3)
    source, _, table, expected_sql = JOBS[name]
    first_row, *remaining_rows = make_edge_case_tables()[source]
    add(lake, make_dataframe(spark, source, remaining_rows[::2]), 0)
    initial_files = list_data_files()
    add(lake, make_dataframe(spark, source, [first_row]), 1)
    assert initial_files and initial_files <= list_data_files()

    for _ in range(2):
        add(lake, make_dataframe(spark, source, remaining_rows[1::2]), 2)
    assert {path.parent.name for path in list_data_files()} == {f"{BATCH}=2"}
    assert_matches_sql(lake.copies()[1].read(table), expected_sql, awkward_tables)


def test_fetch_health_does_not_use_state_store(spark, lake, awkward_tables):
    job_factory = partial(monitors.watch_fetches, lake.primary)
    replay(
        tables.api_pages(spark, awkward_tables),
        "requested_at",
        job_factory,
        deliveries=1,
    )
    checkpoint_dir = Path(lake.roots[0], "progress", "watch_fetches")
    assert (checkpoint_dir / "commits").exists() and not (
        checkpoint_dir / "state"
    ).exists()
