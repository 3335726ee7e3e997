"""Reports on the API response log: extraction outcomes and API behaviour."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taplake.functions.json_text import extract_array_field
from taplake.functions.text import is_non_empty
from taplake.operators import paging
from taplake.operators.skew import top_k

PAGE_SIZE = 200
_QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
_QUANTILE_ACCURACY = 10_000


def audit_attempts(pages: DataFrame) -> DataFrame:
    """Return each attempt's outcome, final page and number of records read."""
    return paging.summarize_attempts_from_pages(pages).drop("last_request")


def run_daily_checks(pages: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Check the latest attempt per feed and day for HTTP 200, JSON objects and multiple pages."""
    latest_attempts = top_k(
        paging.summarize_attempts_from_pages(pages),
        paging.FEED_DAY,
        [F.desc("attempt_no")],
        1,
    )
    first_pages = (
        pages.filter(F.col("page_no") == 1)
        .groupBy(*paging.ATTEMPT)
        .agg(
            F.bool_or(F.col("http_status") == 200).alias("answered"),
            F.bool_or(F.col("body").rlike(r"\A\s*\[\s*\{")).alias("opens_with_object"),
        )
    )
    succeeded = F.col("outcome") == paging.COMPLETE
    records_read = F.col("records_read")
    return latest_attempts.join(first_pages, list(paging.ATTEMPT), "left").select(
        *paging.ATTEMPT,
        F.coalesce("answered", F.lit(False)).alias("first_page_ok"),
        F.when(succeeded, records_read).alias("record_count"),
        (succeeded & ((records_read == 0) | F.col("opens_with_object"))).alias(
            "first_is_object"
        ),
        (succeeded & (records_read > page_size)).alias("several_pages"),
    )


def compute_feed_freshness(pages: DataFrame) -> DataFrame:
    """Return each feed's last successful extraction date and the failed attempt count since."""
    succeeded = F.col("outcome") == paging.COMPLETE
    daily_stats = (
        paging.summarize_attempts_from_pages(pages)
        .groupBy(*paging.FEED_DAY)
        .agg(
            F.count("*").alias("attempts"),
            F.max_by("records_read", F.when(succeeded, F.col("attempt_no"))).alias(
                "records"
            ),
        )
    )
    run_date = F.col("run_date")
    last_good_date = F.col("last_good_date")
    success_date = F.when(F.col("records").isNotNull(), run_date)
    failed_attempts = F.when(
        last_good_date.isNull() | (run_date > last_good_date), F.col("attempts")
    ).otherwise(0)
    feed_stats = (
        daily_stats.withColumn(
            "last_good_date", F.max(success_date).over(Window.partitionBy("feed_id"))
        )
        .groupBy("feed_id", "last_good_date")
        .agg(
            F.max(F.when(run_date == last_good_date, F.col("records"))).alias(
                "record_count"
            ),
            F.sum(failed_attempts).alias("failed_attempts_since"),
        )
    )
    days_stale = F.datediff(
        pages.agg(F.max("run_date")).scalar(), last_good_date
    ).alias("days_stale")
    return feed_stats.select(
        "feed_id", last_good_date, "record_count", days_stale, "failed_attempts_since"
    )


def find_page_overlaps(pages: DataFrame) -> DataFrame:
    """Return ids that appear on more than one page of the same successful attempt."""
    page_blocks = paging.summarize_page_blocks(paging.classify_pages(pages))
    # Most feeds fit on a single page and cannot overlap, so skip them.
    has_multiple_pages = (F.array_size("run") > 1) | (F.col("first_page") > 1)
    page_bodies = paging.read_pages(
        pages, page_blocks.filter(F.col("succeeded") & has_multiple_pages)
    )
    return (
        page_bodies.select(
            *paging.PAGE,
            F.explode(extract_array_field(F.col("body"), "id")).alias("id"),
        )
        .filter(is_non_empty(F.col("id")))
        .groupBy(*paging.ATTEMPT, "id")
        .agg(
            F.min("page_no").alias("first_page"),
            F.max("page_no").alias("last_page"),
            F.count("*").alias("copies"),
        )
        .filter(F.col("first_page") < F.col("last_page"))
    )


def estimate_latency_quantiles(pages: DataFrame) -> DataFrame:
    """Estimate p50, p95 and p99 latency per day and HTTP status, within 0.01% rank error."""
    requests = (
        pages.filter(F.col("elapsed_ms").isNotNull())
        .select(*paging.PAGE, "http_status", "elapsed_ms")
        .distinct()
    )
    quantiles = F.percentile_approx(
        "elapsed_ms", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return requests.groupBy("run_date", "http_status").agg(
        F.count("*").alias("request_count"),
        *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
    )
