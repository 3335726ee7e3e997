"""Command-line interface for schedulers and ``spark-submit``."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taplake import queries
from taplake.errors import LakeError
from taplake.feed import LISTINGS
from taplake.plans import compaction, gold, ingest, mirror, refresh, silver
from taplake.reports.raw_quality import run_snapshot_checks
from taplake.session import build_session, local_session
from taplake.sources.lake import Lake
from taplake.sources.paged_api import PagedApi

log = logging.getLogger(__name__)

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the functions in ``taplake.queries`` that take ``(spark, data_dir)``, by name."""
    modules = (
        importlib.import_module(f"{queries.__name__}.{module.name}")
        for module in pkgutil.iter_modules(queries.__path__)
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(function).parameters) == ["spark", "data_dir"]
        and function.__module__ == module.__name__
    }


def _build_lake(spark: SparkSession, options: argparse.Namespace) -> Lake:
    return Lake(spark, tuple(options.root))


def _build_retry_policy(options: argparse.Namespace) -> refresh.Retry:
    return refresh.Retry(options.retries, options.retry_delay)


def _build_extractor(
    spark: SparkSession, options: argparse.Namespace
) -> Callable[[date], DataFrame]:
    feeds = spark.createDataFrame(
        list(enumerate(options.url, 1)), "feed_id bigint, url string"
    )
    api = PagedApi(page_size=options.page_size, concurrency=options.concurrency)
    return lambda snapshot_date: api.extract(feeds, snapshot_date)


def run_refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    """Fetch the API pages for a date and rebuild bronze, silver and gold."""
    lake = _build_lake(spark, options)
    extract = _build_extractor(spark, options)
    record_count = refresh.refresh(
        lake, LISTINGS, options.date, extract, _build_retry_policy(options)
    )
    log.info("published %d records of %s", record_count, options.date)


def run_restart(spark: SparkSession, options: argparse.Namespace) -> None:
    """Resume an interrupted refresh from existing bronze data, without refetching."""
    record_count = refresh.restart(
        _build_lake(spark, options),
        LISTINGS,
        options.date,
        _build_retry_policy(options),
    )
    log.info("published %d records of %s", record_count, options.date)


def run_ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    """Ingest the API pages for a date into bronze."""
    pages = _build_extractor(spark, options)(options.date)
    ingest.ingest_day(_build_lake(spark, options), LISTINGS, pages, options.date)


def run_convert(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load whole-file JSON documents from dated directories into bronze."""
    ingest.convert_folder(_build_lake(spark, options), LISTINGS, options.documents)


def run_check(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run data quality checks on a date's bronze snapshot, and fail unless all pass."""
    records = _build_lake(spark, options).read(LISTINGS.bronze.partition(options.date))
    checks = run_snapshot_checks(
        records.withColumn("snapshot_date", F.lit(options.date)), LISTINGS
    )
    failed_checks = checks.filter(~F.col("passed")).collect()
    if failed_checks:
        messages = (
            f"{c.check_name} is {c.observed}, not {c.expected}" for c in failed_checks
        )
        raise LakeError("; ".join(messages))
    log.info("the snapshot of %s passed all checks", options.date)


def run_curate(spark: SparkSession, options: argparse.Namespace) -> None:
    """Overwrite silver from a date's bronze snapshot."""
    lake = _build_lake(spark, options)
    snapshot_date = options.date
    if not options.strict:
        return silver.curate_day(lake, LISTINGS, snapshot_date)
    result = silver.publish_if_valid(
        lake,
        LISTINGS,
        lake.read(LISTINGS.bronze.partition(snapshot_date)),
        snapshot_date,
    )
    if not result.published:
        raise LakeError(
            f"{result.malformed_count} of {result.row_count} records are malformed"
        )


def run_aggregate(spark: SparkSession, options: argparse.Namespace) -> None:
    """Overwrite gold with counts aggregated from silver."""
    gold.aggregate(_build_lake(spark, options), LISTINGS)


def run_compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compact silver partitions into a few evenly sized files."""
    compaction.compact(_build_lake(spark, options), LISTINGS.silver, options.max_rows)


def run_repair(spark: SparkSession, options: argparse.Namespace) -> None:
    """Restore missing, stale or corrupt JSON documents in two mirrored directories."""
    report = mirror.repair(spark, dict(zip(("first", "second"), options.folders)))
    report.groupBy("status", "source_root").count().show()


def run_audit(spark: SparkSession, options: argparse.Namespace) -> None:
    """Fail if silver or gold rows differ between storage roots."""
    for table in (LISTINGS.silver, LISTINGS.gold):
        if drifted_partition := mirror.find_drifted_partitions(
            _build_lake(spark, options), table
        ).first():
            raise LakeError(
                f"{table.path} differs between roots, such as in {drifted_partition.asDict()}"
            )


def run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a named query on a directory of tables, and show or write the result."""
    result = discover_queries()[options.name](spark, options.tables)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=40)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands and their options."""
    argument_specs = {
        "--root": dict(
            action="append", required=True, help="a storage root; repeat for mirrors"
        ),
        "--date": dict(
            type=date.fromisoformat, required=True, help="the snapshot, YYYY-MM-DD"
        ),
        "--url": dict(
            action="append",
            required=True,
            help="a feed's URL with {page} and, if wanted, {page_size}; repeat for more feeds",
        ),
        "--page-size": dict(type=int, default=PagedApi.page_size),
        "--concurrency": dict(
            type=int, default=PagedApi.concurrency, help="requests in flight"
        ),
        "--retries": dict(
            type=int, default=refresh.Retry.times, help="per failed stage"
        ),
        "--retry-delay": dict(
            type=float, default=refresh.Retry.delay_seconds, help="in seconds"
        ),
        "--strict": dict(
            action="store_true", help="refuse a snapshot with malformed records"
        ),
        "--max-rows": dict(type=int, default=compaction.MAX_FILE_ROWS, help="per file"),
        "documents": dict(help="the folder that holds the dated folders"),
        "folders": dict(nargs=2, metavar="FOLDER"),
        "name": dict(
            choices=sorted(discover_queries()),
            metavar="NAME",
            help="one of %(choices)s",
        ),
        "--tables": dict(required=True, help="the folder of the input tables"),
        "--output": dict(help="a new folder for the result, as Parquet"),
    }
    snapshot_args = ["--root", "--date"]
    retry_args = ["--retries", "--retry-delay"]
    api_args = ["--url", "--page-size", "--concurrency"]
    commands = {
        "refresh": (run_refresh, [*snapshot_args, *api_args, *retry_args]),
        "restart": (run_restart, [*snapshot_args, *retry_args]),
        "ingest": (run_ingest, [*snapshot_args, *api_args]),
        "convert": (run_convert, ["documents", "--root"]),
        "check": (run_check, snapshot_args),
        "curate": (run_curate, [*snapshot_args, "--strict"]),
        "aggregate": (run_aggregate, ["--root"]),
        "compact": (run_compact, ["--root", "--max-rows"]),
        "repair": (run_repair, ["folders"]),
        "audit": (run_audit, ["--root"]),
        "query": (run_query, ["name", "--tables", "--output"]),
    }
    parser = argparse.ArgumentParser(prog="taplake", description=__doc__)
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine alone"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, (handler, argument_names) in commands.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in argument_names:
            subparser.add_argument(argument, **argument_specs[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("taplake").setLevel(logging.INFO)
    app_name = f"taplake {options.command}"
    spark = SparkSession.getActiveSession() or (
        local_session(app_name, options.local)
        if options.local
        else build_session(app_name)
    )
    try:
        options.run(spark, options)
    except LakeError as error:
        log.error("%s", error)
        return 1
    return 0
