"""Tests for the CLI, using a file-backed mock API."""

import json

from taplake.cli import main
from taplake.feed import LISTINGS
from taplake.plans.ingest import store_bronze
from tests.comparison import collect_sorted_rows
from tests.made_up import make_attempt_pages, day, make_dataframe, listing, records


def test_stages_run_individually_and_failures_set_exit_code(lake, tmp_path):
    for page in make_attempt_pages(
        json.dumps([listing("a")]), json.dumps([listing("b")]), 0
    ):
        (tmp_path / f"{page['page_no']}.json").write_text(page["body"])
    (tmp_path / "4.json").write_text("[]")
    root_args = [arg for root in lake.roots for arg in ("--root", root)]
    api_args = ["--url", f"{tmp_path.as_uri()}/{{page}}.json", "--concurrency", "2"]

    assert main(["ingest", "--date", "2030-01-01", *root_args, *api_args]) == 0
    assert main(["check", "--date", "2030-01-01", *root_args]) == 0
    assert main(["aggregate", *root_args]) == 1
    assert main(["curate", "--date", "2030-01-02", *root_args]) == 1
    assert main(["curate", "--date", "2030-01-01", *root_args]) == 0
    assert main(["aggregate", *root_args]) == 0
    assert collect_sorted_rows(lake.read(LISTINGS.gold)) == [("Norland", "East", "", 2)]

    assert main(["audit", *root_args]) == 0
    lake.primary.replace(
        LISTINGS.silver, lake.read(LISTINGS.silver).replace("b", "a", "id")
    )
    assert main(["audit", *root_args]) == 1


def test_strict_curate_rejects_malformed_snapshot(spark, lake):
    # The record is synthetic and intentionally truncated.
    snapshot_df = make_dataframe(spark, "bronze_records", records(day(1), '{"id":'))
    store_bronze(lake.primary, LISTINGS, snapshot_df, [day(1)])
    options = ["--date", str(day(1)), "--root", lake.roots[0]]
    assert main(["check", *options]) == main(["curate", "--strict", *options]) == 1
    assert not lake.exists(LISTINGS.silver)


def test_whole_file_json_is_repaired_converted_and_published(lake, tmp_path):
    document = json.dumps([listing("a"), listing("b")])
    source_dirs = [tmp_path / "cut off", tmp_path / "whole"]
    for source_dir, text in zip(source_dirs, (document[:20], document)):
        (source_dir / str(day(1))).mkdir(parents=True)
        (source_dir / str(day(1)) / "listings.json").write_text(text)
    root_args = ["--root", lake.roots[0]]

    assert main(["repair", *map(str, source_dirs)]) == 0
    assert main(["convert", str(source_dirs[0]), *root_args]) == 0
    assert main(["restart", "--date", str(day(1)), "--retries", "0", *root_args]) == 0
    assert main(["compact", "--max-rows", "1", *root_args]) == 0
    assert collect_sorted_rows(lake.read(LISTINGS.gold)) == [("Norland", "East", "", 2)]
    assert len(lake.read(LISTINGS.silver).inputFiles()) == 2


def test_named_query_writes_result(spark, small_tables, tmp_path):
    output_path = str(tmp_path / "result")
    assert (
        main(
            [
                "query",
                "location_rollup",
                "--tables",
                small_tables,
                "--output",
                output_path,
            ]
        )
        == 0
    )
    assert spark.read.parquet(output_path).filter("level = 'total'").count() == 1
