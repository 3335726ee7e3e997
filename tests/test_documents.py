"""Tests for reading, converting and repairing raw JSON files. The corrupt files are synthetic."""

import os

import pytest

from taplake.feed import LISTINGS
from taplake.plans import ingest, mirror, silver
from taplake.sources.documents import ArrowFolder, read_snapshots
from tests.comparison import collect_sorted_rows
from tests.made_up import day


def write_file(path, text, mtime=None):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text)
    if mtime:
        os.utime(path, (mtime, mtime))


@pytest.mark.parametrize(
    ("whole_files", "ids"),
    [(True, ["", "indented"]), (False, ["", "", "a", "b", "indented"])],
)
def test_reads_whole_file_json_or_json_lines(lake, tmp_path, whole_files, ids):
    root = tmp_path / "raw files é+%"
    write_file(root / str(day(1)) / "indented.json", '[\n{"id": "indented"}\n]')
    write_file(root / str(day(1)) / "lines.json", '{"id": "a"}\n[{"id": "b"}]\n')
    write_file(root / str(day(2)) / "later.json", '{"id": "later"}')
    silver.curate_documents(lake, LISTINGS, str(root), day(1), whole_files=whole_files)
    assert sorted(row.id for row in lake.read(LISTINGS.silver).collect()) == ids


def test_conversion_reports_corrupt_files_and_overwrites_only_their_partition(
    spark, lake, tmp_path
):
    root = tmp_path / "raw files é+%"
    write_file(root / str(day(1)) / "a.json", '[{"id":"a","x":null}]')
    write_file(root / str(day(2)) / "b +.json", '[{"id":')
    ingest.convert_documents(
        lake, LISTINGS, read_snapshots(spark, str(root), whole_files=True)
    )
    assert collect_sorted_rows(lake.read(ingest.unconverted_files_table(LISTINGS))) == [
        (day(2), "b +.json")
    ]

    write_file(root / str(day(2)) / "b +.json", '{"id":"b"}')
    repaired_df = read_snapshots(spark, str(root), whole_files=True, day=day(2))
    ingest.convert_documents(lake, LISTINGS, repaired_df)
    assert (
        collect_sorted_rows(lake.read(ingest.unconverted_files_table(LISTINGS))) == []
    )
    assert collect_sorted_rows(
        lake.read(LISTINGS.bronze).select("snapshot_date", "payload")
    ) == [
        (day(1), '{"id":"a","x":null}'),
        (day(2), '{"id":"b"}'),
    ]


def test_convert_folder_ingests_or_reports_every_file(lake, tmp_path):
    root = tmp_path / "raw files é+%"
    for name in ("a.json", "_b.json", ".c.json", "_work/d.json"):
        write_file(root / str(day(1)) / name, '[{"id":"a"}]')
    write_file(root / str(day(2)) / "empty.json", "")
    write_file(root / "stray.json", "[{}]")
    write_file(root / "misc" / "e.json", "[{}]")
    ingest.convert_folder(lake, LISTINGS, str(root))
    assert collect_sorted_rows(lake.read(LISTINGS.bronze).select("file_path")) == [
        ("a.json",)
    ]
    assert set(
        collect_sorted_rows(
            lake.copies()[1].read(ingest.unconverted_files_table(LISTINGS))
        )
    ) == {
        (day(1), "_b.json"),
        (day(1), ".c.json"),
        (day(1), "_work/d.json"),
        (day(2), "empty.json"),
        (None, "stray.json"),
        (None, "misc/e.json"),
    }


def test_write_rejects_unshared_local_root(tmp_path):
    with pytest.raises(FileNotFoundError, match="shares"):
        ArrowFolder(f"file:{tmp_path}/on-another-machine").write("a.json", b"[]")


def test_repair_rewrites_only_necessary_files_and_is_idempotent(spark, tmp_path):
    replica_contents = {
        "same": ("[1]", "[1]"),
        "stale": ('["new"]', '["old"]'),
        "cut": ("[1,", "[1,2]"),
        "deep/lost": (None, "{}"),
        "hopeless": ("[", "<html>"),
    }
    for name, texts in replica_contents.items():
        for root, mtime, text in zip(("disk", "bucket"), (2000, 1000), texts):
            if text:
                write_file(tmp_path / root / name, text, mtime)
    roots = {name: str(tmp_path / name) for name in ("disk", "bucket")}

    def get_rewritten_files():
        files = (path for path in tmp_path.rglob("*") if path.is_file())
        return {
            str(path.relative_to(tmp_path)): (path.read_text(), path.stat().st_mtime_ns)
            for path in files
            if path.stat().st_mtime > 2000
        }

    assert collect_sorted_rows(mirror.repair(spark, roots).drop("text_sha256")) == [
        ("cut", "differs", "bucket"),
        ("deep/lost", "bucket_only", "bucket"),
        ("hopeless", "differs", None),
        ("same", "same", "disk"),
        ("stale", "differs", "disk"),
    ]
    after_first_run = get_rewritten_files()
    assert {path: text for path, (text, _) in after_first_run.items()} == {
        "bucket/stale": '["new"]',
        "disk/cut": "[1,2]",
        "disk/deep/lost": "{}",
    }
    mirror.repair(spark, roots)
    assert get_rewritten_files() == after_first_run


@pytest.mark.parametrize("path", ["../outside", "/absolute", "a/../../b"])
def test_write_rejects_path_traversal(tmp_path, path):
    with pytest.raises(ValueError):
        ArrowFolder(f"file:{tmp_path}/root").write(path, b"")
