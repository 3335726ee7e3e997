"""Tests for the daily refresh job and its stages, using synthetic dirty and malformed records."""

import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from taplake.errors import (
    CountMismatchError,
    ExtractionFailedError,
    IncompleteTableError,
)
from taplake.feed import LISTINGS, Feed
from taplake.plans import gold, ingest, silver
from taplake.plans.refresh import Retry, reconcile, refresh, restart
from tests.comparison import collect_sorted_rows
from tests.made_up import make_attempt_pages, day, make_dataframe, records

NO_DELAY_RETRY = Retry(delay_seconds=0)
DIRTY_RECORDS = [
    {
        "id": "a",
        "brewery_type": "micro",
        "country": " Brazil ",
        "state": "São Paulo",
        "extra": 1,
    },
    {"id": "a", "brewery_type": "micro", "country": "Brazil", "state": "So Paulo"},
    {"id": None, "brewery_type": "micro", "country": "Brazil", "state": "São Paulo"},
    {"id": "d", "brewery_type": None, "country": "South Korea", "state": "서울"},
    {"id": "e", "brewery_type": "nano", "country": None, "state": " Utah"},
    {
        "id": "f",
        "brewery_type": "large",
        "country": "Germany\t",
        "state": "Baden-Württemberg",
    },
]


def make_mock_fetcher(spark, *responses):
    return lambda run_date: make_dataframe(
        spark, "api_pages", make_attempt_pages(*responses, on=run_date)
    )


def write_bronze_partition(lake, snapshot_date, *payloads):
    bronze_df = make_dataframe(
        lake.spark, "bronze_records", records(snapshot_date, *payloads)
    )
    ingest.store_bronze(lake, LISTINGS, bronze_df, [snapshot_date])


def list_data_files(lake, table):
    return sorted(Path(lake.location(table)).rglob("part-*"))


def test_refresh_populates_all_layers_and_failed_ingest_leaves_them_unchanged(
    spark, lake
):
    assert (
        refresh(
            lake,
            LISTINGS,
            day(1),
            make_mock_fetcher(spark, json.dumps(DIRTY_RECORDS), 0),
            NO_DELAY_RETRY,
        )
        == 6
    )
    calls = []

    def fetch_with_failing_feed(run_date):
        calls.append(run_date)
        return make_dataframe(
            spark,
            "api_pages",
            make_attempt_pages(1, 0) + make_attempt_pages(1, (500, None), 0, feed_id=2),
        )

    with pytest.raises(ExtractionFailedError, match="1 of 2 feeds"):
        refresh(lake, LISTINGS, day(1), fetch_with_failing_feed, NO_DELAY_RETRY)
    assert len(calls) == 4
    for replica in lake.copies():
        bronze_rows = replica.read(LISTINGS.bronze).orderBy("record_pos").collect()
        assert [json.loads(row.payload) for row in bronze_rows] == DIRTY_RECORDS
        assert replica.read(LISTINGS.silver).count() == 6
        assert collect_sorted_rows(replica.read(LISTINGS.gold)) == [
            ("Brazil", "So Paulo", "micro", 3),
            ("Germany\t", "BadenWrttemberg", "large", 1),
            ("South Korea", None, "", 1),
            (None, " Utah", "nano", 1),
        ]


def test_retry_stops_after_first_success():
    outcomes = [OSError(), OSError(), None, OSError()]

    def flaky_stage():
        if error := outcomes.pop(0):
            raise error

    NO_DELAY_RETRY.run("stage", flaky_stage)
    assert len(outcomes) == 1


def test_empty_feed_produces_empty_tables_with_schema(spark, lake):
    assert (
        refresh(
            lake.primary, LISTINGS, day(1), make_mock_fetcher(spark, 0), NO_DELAY_RETRY
        )
        == 0
    )
    assert lake.read(LISTINGS.silver).columns == LISTINGS.schema.names


def test_refresh_supports_custom_feed_with_flat_schema(spark, lake):
    schema = StructType.fromDDL("code int, region string, year int")
    wines_feed = Feed(
        "wines", schema, "code", ("year",), ("region",), "wines", {"region": F.upper}
    )
    page = [
        {"code": 1, "region": "x", "year": "1999"},
        {"code": "?", "region": "X", "year": "n/a"},
    ]
    assert (
        refresh(
            lake.primary,
            wines_feed,
            day(1),
            make_mock_fetcher(spark, json.dumps(page), 0),
            NO_DELAY_RETRY,
        )
        == 2
    )
    assert collect_sorted_rows(lake.read(wines_feed.silver)) == [
        (1, "X", 1999),
        (None, "X", None),
    ]
    assert collect_sorted_rows(lake.read(wines_feed.gold)) == [("X", 1)]


def test_reingesting_date_overwrites_only_its_partition(spark, lake):
    initial_pages = make_attempt_pages(2, 0) + make_attempt_pages(3, 0, on=day(2))
    ingest.ingest_pages(
        lake, LISTINGS, make_dataframe(spark, "api_pages", initial_pages)
    )
    rerun_pages = make_attempt_pages(1, 0) + make_attempt_pages((500, None), on=day(2))
    assert ingest.ingest_pages(
        lake, LISTINGS, make_dataframe(spark, "api_pages", rerun_pages)
    ) == [day(1)]
    for replica in lake.copies():
        counts_df = replica.read(LISTINGS.bronze).groupBy("snapshot_date").count()
        assert collect_sorted_rows(counts_df) == [(day(1), 1), (day(2), 3)]


def test_restart_updates_stale_replica_after_interrupted_run(lake):
    write_bronze_partition(lake, day(1), {"id": "old", "country": "Gone"})
    silver.curate_day(lake, LISTINGS, day(1))
    write_bronze_partition(lake, day(1), {"id": "new", "country": "Norland"})
    silver.curate_day(lake.primary, LISTINGS, day(1))
    files_before_restart = list_data_files(lake, LISTINGS.silver)
    with pytest.raises(IncompleteTableError):
        gold.aggregate(lake, LISTINGS)

    assert restart(lake, LISTINGS, day(1), NO_DELAY_RETRY) == 1
    assert list_data_files(lake, LISTINGS.silver) == files_before_restart
    for replica in lake.copies():
        assert collect_sorted_rows(
            replica.read(LISTINGS.silver).select("id", "country")
        ) == [("new", "Norland")]

    write_bronze_partition(lake, day(1), {}, {})
    with pytest.raises(CountMismatchError):
        reconcile(lake, LISTINGS, day(1))


def test_missing_snapshot_raises_instead_of_truncating_silver(lake, tmp_path):
    with pytest.raises(IncompleteTableError):
        silver.curate_day(lake, LISTINGS, day(1))
    with pytest.raises(IncompleteTableError):
        silver.curate_documents(lake, LISTINGS, str(tmp_path), day(1))


def test_rejected_snapshot_leaves_silver_unchanged(spark, lake):
    def try_publish(snapshot_date, *payloads):
        bronze_df = make_dataframe(
            spark, "bronze_records", records(snapshot_date, *payloads)
        )
        return silver.publish_if_valid(lake, LISTINGS, bronze_df, snapshot_date)

    assert try_publish(day(1), {"id": "a"}, {}).published
    published_files = list_data_files(lake, LISTINGS.silver)
    assert try_publish(day(2), {"id": "b"}, '{"id":') == silver.PublishResult(
        row_count=2, malformed_count=1
    )
    assert list_data_files(lake, LISTINGS.silver) == published_files
    assert silver.serving_date(lake, LISTINGS) == day(1)


def test_log_summary_is_reused_for_date_selection_and_ingest_validation(spark, lake):
    page_log = (
        make_attempt_pages(1, 0, on=day(1))
        + make_attempt_pages(3, 0, on=day(2))
        + make_attempt_pages(2, (500, None), on=day(3))
    )
    pages_df = make_dataframe(spark, "api_pages", page_log)
    summary = ingest.summarize_log(pages_df)
    assert ingest.last_complete_date(summary) == day(2)
    with pytest.raises(ExtractionFailedError, match="1 of 1 feeds"):
        ingest.ingest_day(lake, LISTINGS, pages_df, day(3), summary)
    ingest.ingest_day(lake, LISTINGS, pages_df, day(2), summary)
    assert collect_sorted_rows(
        lake.read(LISTINGS.bronze).groupBy("snapshot_date").count()
    ) == [(day(2), 3)]
