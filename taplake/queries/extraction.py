"""Queries for monitoring API extraction."""

from pyspark.sql import DataFrame, SparkSession

from taplake.queries import sql_parts as sql
from taplake.reports import extraction
from taplake.sources.tables import api_pages


def extract_attempt_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where and why each extraction attempt stopped."""
    return extraction.audit_attempts(api_pages(spark, data_dir))


EXTRACT_ATTEMPT_AUDIT_SQL = (
    f"{sql.WITH_ATTEMPTS} SELECT * EXCLUDE (last_request) FROM attempts"
)


def extract_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each feed's last attempt per day for HTTP 200, JSON objects and multiple pages."""
    return extraction.run_daily_checks(api_pages(spark, data_dir))


EXTRACT_CHECKS_SQL = f"""{sql.WITH_ATTEMPTS}
SELECT feed_id, run_date, attempt_no, coalesce(http_status = 200, false) AS first_page_ok,
       CASE WHEN outcome = 'complete' THEN records_read END AS record_count,
       outcome = 'complete' AND coalesce(json_type(payload), 'OBJECT') = 'OBJECT'
           AS first_is_object,
       coalesce(record_count > 200, false) AS several_pages
FROM attempts
LEFT JOIN (FROM pages WHERE page_no = 1) USING (feed_id, run_date, attempt_no)
LEFT JOIN (FROM records WHERE page_no = 1 AND place = 0) USING (feed_id, run_date, attempt_no)
QUALIFY attempt_no = max(attempt_no) OVER (PARTITION BY feed_id, run_date)
"""


def feed_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each feed's last complete extraction and its age in days."""
    return extraction.compute_feed_freshness(api_pages(spark, data_dir))


FEED_FRESHNESS_SQL = f"""{sql.WITH_ATTEMPTS}, last_good AS (
    SELECT feed_id, max(run_date) AS last_good_date, arg_max(records_read, run_date) AS record_count
    FROM stored_attempts GROUP BY feed_id
)
SELECT feed_id, last_good_date, record_count,
       ((SELECT max(run_date) FROM api_pages) - last_good_date)::INTEGER AS days_stale,
       count(*) FILTER (coalesce(run_date > last_good_date, true)) AS failed_attempts_since
FROM attempts LEFT JOIN last_good USING (feed_id) GROUP BY feed_id, last_good_date, record_count
"""


def paging_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ids duplicated across pages of one extraction, which are double-counted in gold."""
    return extraction.find_page_overlaps(api_pages(spark, data_dir))


PAGING_OVERLAPS_SQL = f"""{sql.WITH_ATTEMPTS}
SELECT feed_id, run_date, attempt_no, {sql.value_of("id")} AS id,
       min(page_no) AS first_page, max(page_no) AS last_page, count(*) AS copies
FROM {sql.parsed("records")} WHERE id <> '' GROUP BY ALL HAVING first_page < last_page
"""


def approx_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail API latency per day and status."""
    return extraction.estimate_latency_quantiles(api_pages(spark, data_dir))
