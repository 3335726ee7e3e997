"""Tests for mirrored tables and the shared checkpoint directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructType

from taplake.errors import IncompleteTableError
from taplake.session import temporary_settings
from taplake.sources.lake import Lake, Table
from taplake.workspace import get_checkpoint_dir
from tests.comparison import collect_sorted_rows
from tests.made_up import day

BY_STATE_TABLE = Table(
    "by_state",
    StructType().add("state", StringType()).add("id", StringType()),
    ("state",),
    cluster=True,
)
BY_DAY_TABLE = Table(
    "by_day", StructType().add("day", DateType()).add("id", StringType()), ("day",)
)


def replace_table(lake, table, *rows, label=None):
    lake.replace(table, lake.spark.createDataFrame(list(rows), table.schema), label)


def test_partition_values_remain_strings_and_empty_values_become_null(lake):
    replace_table(lake, BY_STATE_TABLE, ("01", "a"), ("1", "b"), ("", "c"))
    assert collect_sorted_rows(lake.read(BY_STATE_TABLE)) == [
        ("01", "a"),
        ("1", "b"),
        (None, "c"),
    ]


def test_read_partition_does_not_list_other_partitions(lake):
    ascii_chunks = [
        "".join(map(chr, range(start, start + 16))) for start in range(1, 129, 16)
    ]
    states = [None, "01", "São Paulo ", *ascii_chunks]
    replace_table(lake.primary, BY_STATE_TABLE, *((state, "a") for state in states))
    for state in states:
        df = lake.read_partition(BY_STATE_TABLE, state)
        assert collect_sorted_rows(df) == [(state, "a")] and len(df.inputFiles()) == 1
    assert collect_sorted_rows(lake.read_partition(BY_STATE_TABLE, "1")) == []


def test_replace_drops_stale_partitions_under_every_root(spark, lake):
    with temporary_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        replace_table(
            lake, BY_STATE_TABLE, ("East", "a"), ("West", "b"), label={"run": 1}
        )
        replace_table(lake, BY_STATE_TABLE, ("East", "c"), label={"run": 2})
    assert [
        collect_sorted_rows(replica.read(BY_STATE_TABLE)) for replica in lake.copies()
    ] == [[("East", "c")]] * 2
    assert lake.label(BY_STATE_TABLE) == {"run": 2}


def test_replicas_match_for_nondeterministic_input(spark, lake):
    random_uuid = F.reflect(F.lit("java.util.UUID"), F.lit("randomUUID"))
    lake.replace(
        BY_STATE_TABLE,
        spark.range(5).select(F.lit("x"), random_uuid).toDF("state", "id"),
    )
    disk_rows, bucket_rows = (
        collect_sorted_rows(replica.read(BY_STATE_TABLE)) for replica in lake.copies()
    )
    assert disk_rows == bucket_rows


def test_evaluation_failure_leaves_table_unchanged(lake):
    table = Table("flat", BY_STATE_TABLE.schema)
    lake = lake.primary
    replace_table(lake, table, ("East", "a"))
    failing_df = lake.read(table).withColumn(
        "id", F.raise_error("bad input").cast("string")
    )
    with pytest.raises(Exception, match="bad input"):
        lake.replace(table, failing_df)
    assert collect_sorted_rows(lake.read(table)) == [("East", "a")]


def test_replace_with_two_roots_skips_checkpoint_and_allows_self_overwrite(
    spark, lake, monkeypatch
):
    replace_table(lake, BY_STATE_TABLE, ("East", "a"))
    monkeypatch.setattr(
        type(spark.range(0)), "checkpoint", lambda df: pytest.fail("third write")
    )
    failing_df = lake.read(BY_STATE_TABLE).withColumn(
        "id", F.raise_error("bad input").cast("string")
    )
    with pytest.raises(Exception, match="bad input"):
        lake.replace(BY_STATE_TABLE, failing_df)
    assert lake.is_whole(BY_STATE_TABLE)

    lake.replace(
        BY_STATE_TABLE, lake.read(BY_STATE_TABLE).withColumn("id", F.upper("id"))
    )
    lake.replace_days(
        BY_DAY_TABLE,
        spark.createDataFrame([(day(1), "b")], BY_DAY_TABLE.schema),
        [day(1)],
    )
    for replica in lake.copies():
        assert collect_sorted_rows(replica.read(BY_STATE_TABLE)) + collect_sorted_rows(
            replica.read(BY_DAY_TABLE)
        ) == [("East", "A"), (day(1), "b")]


def test_incomplete_replica_is_never_read(lake):
    replace_table(lake, BY_STATE_TABLE, ("East", "whole"))
    replace_table(lake.primary, BY_STATE_TABLE, ("East", "half"))
    disk_marker, bucket_marker = (
        Path(replica.location(BY_STATE_TABLE), "_SUCCESS") for replica in lake.copies()
    )
    disk_marker.unlink()
    assert collect_sorted_rows(lake.read(BY_STATE_TABLE)) == [("East", "whole")]
    bucket_marker.unlink()
    with pytest.raises(IncompleteTableError):
        lake.read(BY_STATE_TABLE)


def test_replace_days_overwrites_or_clears_only_target_partitions(spark, lake):
    old_df = spark.createDataFrame(
        [(day(n), "old") for n in (1, 2, 3)], BY_DAY_TABLE.schema
    )
    lake.replace_days(BY_DAY_TABLE, old_df, [day(1), day(2), day(3)])
    new_df = spark.createDataFrame([(day(1), "new")], BY_DAY_TABLE.schema)
    lake.replace_days(BY_DAY_TABLE, new_df, [day(1), day(2)])
    for replica in lake.copies():
        assert collect_sorted_rows(replica.read(BY_DAY_TABLE)) == [
            (day(1), "new"),
            (day(3), "old"),
        ]
    assert lake.is_whole(BY_DAY_TABLE.partition(day(2)))


def test_lake_rejects_single_string_as_roots(spark):
    with pytest.raises(ValueError):
        Lake(spark, "/some/root")


def make_mock_cluster_session(conf):
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=print
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_cluster_requires_configured_checkpoint_dir():
    assert (
        get_checkpoint_dir(
            make_mock_cluster_session({"spark.checkpoint.dir": "hdfs://x/y/"})
        )
        == "hdfs://x/y"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_mock_cluster_session({}))
