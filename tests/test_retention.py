"""Tests for archiving expired snapshots and exporting plain JSON. All payloads are synthetic."""

import gzip
import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from taplake.errors import CountMismatchError
from taplake.feed import LISTINGS
from taplake.plans import plain_records, retention
from taplake.plans.ingest import store_bronze
from taplake.sources.lake import Lake
from tests.comparison import collect_sorted_rows
from tests.made_up import day, make_dataframe, records
from tests.test_query_plans import plan_of

SNAPSHOTS = {
    1: ['{"a":1}'] * 5 + ["", "<html>\n"],
    2: ['{"a": 1}', '{"a":1}'],
    3: ['{"a":1}'],
}


@pytest.fixture
def raw(spark):
    rows = [
        row
        for day_no, payloads in SNAPSHOTS.items()
        for row in records(day(day_no), *payloads)
    ]
    return make_dataframe(spark, "bronze_records", rows)


def test_later_cutoff_extends_archive_and_archived_dates_are_restorable(
    lake, raw, monkeypatch
):
    monkeypatch.setattr(retention, "_COPIES_PER_TASK", 2)
    store_bronze(lake, LISTINGS, raw, list(map(day, SNAPSHOTS)))
    assert retention.archive_expired(lake.primary, LISTINGS, day(2)) == [day(1)]
    assert retention.archive_expired(lake, LISTINGS, day(3)) == [day(1), day(2)]
    for day_no, replica in enumerate(lake.copies(), 1):
        assert replica.read(retention.archived_payloads_table(LISTINGS)).count() == 4
        restored_rows = retention.restore(replica, LISTINGS, day(day_no)).collect()
        assert sorted(row.payload for row in restored_rows) == sorted(SNAPSHOTS[day_no])


def test_archive_verification_fails_when_payloads_are_missing(lake, raw, monkeypatch):
    store_bronze(lake, LISTINGS, raw, list(map(day, SNAPSHOTS)))
    original_append = Lake.append
    monkeypatch.setattr(
        Lake,
        "append",
        lambda self, table, df: original_append(self, table, df.limit(2)),
    )
    with pytest.raises(CountMismatchError, match=str(day(1))):
        retention.archive_expired(lake, LISTINGS, day(2))


@pytest.mark.parametrize(
    "damage",
    [
        lambda df: df.withColumn("payload", F.upper("payload")),
        lambda df: df.withColumn("payload", F.nullif("payload", F.lit(""))),
        lambda df: df.union(df),
    ],
    ids=["changed", "blanked", "doubled"],
)
def test_archive_verification_fails_when_mirror_is_corrupted(lake, raw, damage):
    store_bronze(lake, LISTINGS, raw, list(map(day, SNAPSHOTS)))
    retention.archive_expired(lake, LISTINGS, day(2))
    mirror = lake.copies()[1]
    payloads_table = retention.archived_payloads_table(LISTINGS)
    mirror.replace(payloads_table, damage(mirror.read(payloads_table)))
    with pytest.raises(CountMismatchError, match=f"bucket cannot restore {day(1)}"):
        retention.archive_expired(lake, LISTINGS, day(2))


def test_archive_verification_fails_when_duplicate_counts_are_lost(
    lake, raw, monkeypatch
):
    def replace_days_with_reset_counts(self, table, df, dates):
        original_replace_days(
            self, table, df.withColumn("copies", F.lit(1).cast("long")), dates
        )

    store_bronze(lake, LISTINGS, raw, list(map(day, SNAPSHOTS)))
    original_replace_days = Lake.replace_days
    monkeypatch.setattr(Lake, "replace_days", replace_days_with_reset_counts)
    with pytest.raises(CountMismatchError, match=str(day(1))):
        retention.archive_expired(lake, LISTINGS, day(3))


def test_in_sync_mirror_appends_only_new_payloads_without_shuffle(
    lake, raw, monkeypatch
):
    def append_and_track_shuffles(self, table, df):
        if "Exchange" in plan_of(df):
            roots_with_shuffle.update(self.roots)
        original_append(self, table, df)

    store_bronze(lake, LISTINGS, raw, list(map(day, SNAPSHOTS)))
    original_append = Lake.append
    roots_with_shuffle = set()
    monkeypatch.setattr(Lake, "append", append_and_track_shuffles)
    for cutoff, expected_count in ((2, 3), (3, 4), (3, 4)):
        retention.archive_expired(lake, LISTINGS, day(cutoff))
        for replica in lake.copies():
            assert (
                replica.read(retention.archived_payloads_table(LISTINGS)).count()
                == expected_count
            )
    assert roots_with_shuffle == set(lake.primary.roots)


def test_diverged_replicas_archive_their_own_records(spark, lake):
    for replica, payload in zip(lake.copies(), "ab"):
        bronze_df = make_dataframe(spark, "bronze_records", records(day(1), payload))
        store_bronze(replica, LISTINGS, bronze_df, [day(1)])
    assert retention.archive_expired(lake, LISTINGS, day(2)) == [day(1)]
    for replica, payload in zip(lake.copies(), "ab"):
        assert collect_sorted_rows(retention.restore(replica, LISTINGS, day(1))) == [
            (day(1), payload)
        ]


def test_bronze_files_are_gzipped_and_respect_line_limit_on_all_replicas(
    lake, raw, monkeypatch
):
    monkeypatch.setattr("taplake.sources.lake._COMPRESSED_FILE_LINES", 3)
    store_bronze(lake, LISTINGS, raw.coalesce(1), list(map(day, SNAPSHOTS)))
    for replica in lake.copies():
        paths = Path(replica.location(LISTINGS.bronze.partition(day(1)))).glob("part-*")
        lines_by_file = [
            gzip.decompress(path.read_bytes()).splitlines() for path in paths
        ]
        assert max(map(len, lines_by_file)) == 3
        stored_payloads = [
            json.loads(line)["payload"] for lines in lines_by_file for line in lines
        ]
        assert sorted(stored_payloads) == sorted(SNAPSHOTS[1])


def test_plain_records_expose_payload_keys_to_standard_json_reader(spark, lake, raw):
    plain_records.store_plain_records(lake, LISTINGS, raw)
    stored_df = spark.read.json(
        lake.copies()[1].location(plain_records.plain_records_table(LISTINGS))
    )
    assert collect_sorted_rows(stored_df) == [(1, day(1))] * 5 + [(1, day(2))] * 2 + [
        (1, day(3))
    ]
    non_objects_df = lake.read(plain_records.non_objects_table(LISTINGS))
    assert collect_sorted_rows(non_objects_df) == [(day(1), ""), (day(1), "<html>\n")]
