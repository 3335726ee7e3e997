"""Derive extraction attempts and their records from a log of paginated API responses.

An attempt reads pages 1, 2, ... and succeeds when it reaches an empty page preceded only by
data pages. A short page does not end the attempt, and pages after the stop page are ignored.
Duplicate rows for the same request are counted once.

The log may be skewed towards one feed, so a feed's pages are never collected in a single task:
they are pre-aggregated in blocks of ``PAGES_PER_BLOCK``, and only the block summaries are
combined per attempt.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taplake.functions.json_text import (
    parse_array_elements,
    array_length,
    is_empty_value,
)

FEED_DAY = ("feed_id", "run_date")
ATTEMPT = (*FEED_DAY, "attempt_no")
PAGE = (*ATTEMPT, "page_no")

DATA = "data"
COMPLETE = "complete"
PAGES_PER_BLOCK = 1024


def classify_pages(pages: DataFrame) -> DataFrame:
    """Add each page's ``record_count`` and ``outcome``.

    The outcome is data, complete (the empty page that ends a feed), no_response, http_error
    or bad_body.
    """
    status, body = F.col("http_status"), F.col("body")
    outcome = (
        F.when(status.isNull(), "no_response")
        .when(status >= 400, "http_error")
        .when(F.col("record_count") > 0, DATA)
        .when(is_empty_value(body), COMPLETE)
        .otherwise("bad_body")
    )
    pages_with_counts = pages.withColumn(
        "record_count", F.when(status < 400, array_length(body))
    )
    return pages_with_counts.withColumn("outcome", outcome)


def _array_sum(counts: Column) -> Column:
    return F.aggregate(
        counts, F.lit(0).cast("long"), lambda total, count: total + count
    )


def summarize_page_blocks(classified_pages: DataFrame) -> DataFrame:
    """Summarise classified pages per attempt and block of page numbers.

    ``run`` holds the record counts of the block's pages that the attempt read. ``stop`` is the
    outcome of the attempt's stop page, if that page was logged and belongs to this block.
    ``records_before`` counts the records in preceding blocks, and ``succeeded`` indicates whether
    the whole attempt succeeded.
    """
    page_no = F.col("page_no")
    page = F.struct(page_no, "outcome", "record_count", "requested_at")
    first_page = (
        F.floor((F.greatest(page_no, F.lit(1)) - 1) / PAGES_PER_BLOCK) * PAGES_PER_BLOCK
        + 1
    )
    blocks = classified_pages.groupBy(*ATTEMPT, first_page.alias("first_page")).agg(
        F.sort_array(F.collect_set(F.when(page_no >= 1, page))).alias("pages")
    )

    # For sorted data pages, page_no == first_page + index holds only before the first gap.
    first_page, pages, leading_pages = (
        F.col("first_page"),
        F.col("pages"),
        F.col("leading"),
    )
    data_pages = F.filter(pages, lambda p: p["outcome"] == DATA)
    contiguous_pages = F.filter(
        data_pages, lambda p, index: p["page_no"] == first_page + index
    )
    stop_page_no = first_page + F.size(leading_pages)
    stop_page = F.get(F.filter(pages, lambda p: p["page_no"] == stop_page_no), 0)
    last_request = F.greatest(
        F.array_max(leading_pages["requested_at"]), stop_page["requested_at"]
    )
    blocks = blocks.withColumn("leading", contiguous_pages).select(
        *ATTEMPT,
        first_page,
        F.size(pages).alias("pages_logged"),
        leading_pages["record_count"].alias("run"),
        stop_page["outcome"].alias("stop"),
        last_request.alias("last_request"),
    )

    attempt_window = Window.partitionBy(*ATTEMPT).orderBy("first_page")
    prior_window = attempt_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = attempt_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_reached = F.col("pages_before") + 1 == first_page
    return (
        blocks.withColumns(
            {
                "pages_before": F.coalesce(
                    F.sum(F.size("run")).over(prior_window), F.lit(0)
                ),
                "records_before": F.coalesce(
                    F.sum(_array_sum(F.col("run"))).over(prior_window), F.lit(0)
                ),
            }
        )
        .withColumns(
            {c: F.when(is_reached, F.col(c)) for c in ("run", "stop", "last_request")}
        )
        .withColumn(
            "succeeded", F.max(F.col("stop").eqNullSafe(COMPLETE)).over(full_window)
        )
        .drop("pages_before")
    )


def summarize_attempts(blocks: DataFrame) -> DataFrame:
    """Return one row per attempt with its stop page, outcome and read statistics."""
    pages_read = F.coalesce(F.sum(F.array_size("run")), F.lit(0))
    return blocks.groupBy(*ATTEMPT).agg(
        (pages_read + 1).cast("int").alias("stop_page"),
        F.coalesce(F.max("stop"), F.lit("missing_page")).alias("outcome"),
        F.coalesce(F.sum(_array_sum(F.col("run"))), F.lit(0)).alias("records_read"),
        (F.sum("pages_logged") - pages_read - F.count("stop")).alias("ignored_pages"),
        F.max("last_request").alias("last_request"),
    )


def summarize_attempts_from_pages(pages: DataFrame) -> DataFrame:
    """Compute ``summarize_attempts`` directly from the raw response log."""
    return summarize_attempts(summarize_page_blocks(classify_pages(pages)))


def filter_last_successful_attempts(blocks: DataFrame) -> DataFrame:
    """Keep the blocks of the highest-numbered successful attempt per feed and date."""
    latest_first_window = Window.partitionBy(*FEED_DAY).orderBy(F.desc("attempt_no"))
    ranked = blocks.filter("succeeded").withColumn(
        "age", F.dense_rank().over(latest_first_window)
    )
    return ranked.filter(F.col("age") == 1).drop("age")


def read_pages(pages: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return the deduplicated pages read in ``blocks``, with their ``records_before`` offsets."""
    index = F.col("index")
    page_offsets = blocks.select(
        "*", F.posexplode("run").alias("index", "records")
    ).select(
        *ATTEMPT,
        (F.col("first_page") + index).cast("int").alias("page_no"),
        (F.col("records_before") + _array_sum(F.slice("run", 1, index))).alias(
            "records_before"
        ),
    )
    bodies = pages.filter(F.col("http_status") < 400).select(*PAGE, "body")
    return bodies.join(page_offsets, list(PAGE)).dropDuplicates(PAGE)


def read_records(pages: DataFrame, blocks: DataFrame) -> DataFrame:
    """Explode the pages read in ``blocks`` into records, as JSON text in ``payload``.

    ``record_pos`` is the 1-based position within the attempt, in page order and then array order.
    """
    elements = F.posexplode(parse_array_elements(F.col("body"))).alias(
        "index", "payload"
    )
    record_pos = F.col("records_before") + F.col("index") + 1
    return (
        read_pages(pages, blocks)
        .select(*PAGE, "records_before", elements)
        .select(*PAGE, record_pos.alias("record_pos"), "payload")
    )
