"""Queries on how listings change between snapshots."""

from pyspark.sql import DataFrame, SparkSession

from taplake.queries import sql_parts as sql
from taplake.reports import bridge, evolution
from taplake.sources.tables import listing_snapshots

_CALENDAR = sql.calendar("listing_snapshots")


def snapshot_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate listings by id and snapshot date, counting copies and distinct variants."""
    return evolution.deduplicate(listing_snapshots(spark, data_dir))


SNAPSHOT_DEDUP_SQL = f"""
SELECT snapshot_date, id, row_no, name, brewery_type, country, state, copies, variants
FROM {sql.DEDUPLICATED_SNAPSHOTS} JOIN (
    SELECT snapshot_date, id, count(*) AS copies,
           count(DISTINCT [{", ".join(sql.ARCHIVE_CONTENT)}]) AS variants
    FROM listing_snapshots GROUP BY ALL
) USING (snapshot_date, id)
"""


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a change feed of added, removed and updated listings from consecutive snapshots."""
    return evolution.detect_changes(listing_snapshots(spark, data_dir))


_CHANGED_FIELDS = ", ".join(
    f"CASE WHEN was.{name} IS DISTINCT FROM now.{name} THEN '{name}' END"
    for name in sorted(sql.ARCHIVE_CONTENT)
)
SNAPSHOT_CHANGES_SQL = f"""
WITH seen AS (FROM {sql.DEDUPLICATED_SNAPSHOTS} JOIN {_CALENDAR} USING (snapshot_date))
SELECT coalesce(now.snapshot_date, was.next_date) AS snapshot_date, coalesce(now.id, was.id) AS id,
       CASE WHEN was.id IS NULL THEN 'added' WHEN now.id IS NULL THEN 'removed' ELSE 'changed' END
           AS change,
       CASE WHEN change = 'changed' THEN concat_ws(',', {_CHANGED_FIELDS}) ELSE '' END AS changed_fields
FROM (FROM seen WHERE next_date IS NOT NULL) was
FULL JOIN (FROM seen WHERE previous_date IS NOT NULL) now
  ON was.id = now.id AND was.next_date = now.snapshot_date
WHERE change <> 'changed' OR changed_fields <> ''
"""


def type_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions between brewery types, such as from planning to open."""
    return evolution.type_transitions(listing_snapshots(spark, data_dir))


TYPE_TRANSITIONS_SQL = f"""
SELECT from_type, to_type, count(*) AS transition_count, count(DISTINCT id) AS listing_count,
       count(*) / sum(count(*)) OVER (PARTITION BY from_type) AS from_share
FROM (SELECT id, lower(trim(coalesce(brewery_type, ''), ' ')) AS to_type,
             lag(to_type) OVER (PARTITION BY id ORDER BY snapshot_date) AS from_type
      FROM {sql.DEDUPLICATED_SNAPSHOTS})
WHERE from_type <> to_type GROUP BY from_type, to_type
"""


def listing_lifespans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each listing was added and removed, and how many times it reappeared."""
    return evolution.compute_lifespans(listing_snapshots(spark, data_dir))


LISTING_LIFESPANS_SQL = f"""
SELECT id, min(snapshot_date) AS first_seen, max(snapshot_date) AS last_seen,
       count(*) AS dates_seen, count(DISTINCT run) - 1 AS comebacks,
       arg_max_null(next_date, date_no) AS left_on
FROM (SELECT *, date_no - row_number() OVER (PARTITION BY id ORDER BY date_no) AS run
      FROM {sql.DEDUPLICATED_SNAPSHOTS} JOIN {_CALENDAR} USING (snapshot_date))
GROUP BY id
"""


def state_growth_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute forward-filled daily listing counts per state, with week-over-week change."""
    return evolution.compute_state_growth(listing_snapshots(spark, data_dir))


STATE_GROWTH_TREND_SQL = f"""
WITH counts AS (
    SELECT country, state, snapshot_date, count(DISTINCT nullif(id, '')) AS listing_count
    FROM (SELECT country, state, snapshot_date, id FROM {sql.CLEANED_ARCHIVE}
          UNION ALL
          SELECT *, unnest((SELECT list(DISTINCT snapshot_date) FROM listing_snapshots)), NULL
          FROM (SELECT DISTINCT country, state FROM {sql.CLEANED_ARCHIVE}))
    GROUP BY ALL
), days AS (
    SELECT snapshot_date,
           snapshot_date + unnest(range(coalesce(next_date - snapshot_date, 1)))::INTEGER
               AS calendar_date
    FROM {_CALENDAR}
)
SELECT country, state, calendar_date, listing_count, calendar_date <> snapshot_date AS carried,
       listing_count
           - lag(listing_count, 7) OVER (PARTITION BY country, state ORDER BY calendar_date)
           AS week_change
FROM counts JOIN days USING (snapshot_date)
"""


def gold_count_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the daily change in each gold count into added, removed and updated listings."""
    return bridge.build_count_bridge(listing_snapshots(spark, data_dir))


GOLD_COUNT_BRIDGE_SQL = f"""
WITH placed AS (
    SELECT *, coalesce(id <> '', false)
              AND row_no = max(row_no) OVER (PARTITION BY id, snapshot_date) AS leads
    FROM {sql.CLEANED_ARCHIVE} JOIN {_CALENDAR} USING (snapshot_date)
), sides AS (
    SELECT *, true AS is_new, snapshot_date AS day, previous_date AS other_day FROM placed
    UNION ALL SELECT *, false, next_date, next_date FROM placed
), fates AS (
    SELECT a.day, a.country, a.state, a.brewery_type, a.is_new,
           CASE WHEN NOT a.leads THEN 'surplus' WHEN b.id IS NULL THEN 'alone'
                WHEN [a.country, a.state] IS DISTINCT FROM [b.country, b.state] THEN 'moved'
                WHEN a.brewery_type <> b.brewery_type THEN 'retyped' END AS fate
    FROM sides a LEFT JOIN (FROM placed WHERE leads) b
      ON a.id = b.id AND a.other_day = b.snapshot_date
    WHERE a.other_day IS NOT NULL
)
SELECT day AS snapshot_date, country, state, brewery_type,
       count(*) FILTER (NOT is_new) AS old_count,
       count(*) FILTER (is_new AND fate = 'alone') AS added,
       count(*) FILTER (NOT is_new AND fate = 'alone') AS removed,
       count(*) FILTER (is_new AND fate = 'moved') AS moved_in,
       count(*) FILTER (NOT is_new AND fate = 'moved') AS moved_out,
       count(*) FILTER (is_new AND fate = 'retyped') AS retyped_in,
       count(*) FILTER (NOT is_new AND fate = 'retyped') AS retyped_out,
       count(*) FILTER (is_new AND fate = 'surplus')
           - count(*) FILTER (NOT is_new AND fate = 'surplus') AS surplus_change,
       count(*) FILTER (is_new) AS new_count
FROM fates GROUP BY ALL
"""
