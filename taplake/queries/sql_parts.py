"""DuckDB SQL fragments shared across queries."""

from taplake.feed import LISTINGS

COLUMNS = ", ".join(LISTINGS.schema.names)
COLUMN_NAMES = str(LISTINGS.schema.names)
# The archive has every listing field but address_3.
ARCHIVE_CONTENT = [
    name for name in LISTINGS.schema.names if name not in ("id", "address_3")
]
VALID_POINT = """(latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
    AND NOT (latitude = 0 AND longitude = 0))"""


def clean_country(text: str = "country") -> str:
    """Return SQL that normalizes a raw country to its silver value."""
    return f"nullif(trim({text}, ' '), '')"


def clean_state(text: str = "state") -> str:
    """Return SQL that normalizes a raw state to its silver value."""
    return f"nullif(regexp_replace({text}, '[^a-zA-Z0-9 ]', '', 'g'), '')"


def number(text: str) -> str:
    """Return SQL that parses a decimal string as a double, yielding null if it is invalid."""
    pattern = " *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN try_cast({text} AS DOUBLE) END"


def json_type(text: str) -> str:
    """Return SQL for a string's JSON type, yielding null for invalid JSON."""
    return f"CASE WHEN json_valid({text}) THEN json_type({text}) END"


def parsed(source: str) -> str:
    """Return a subquery adding each payload's ``keys`` and ``vals``, reversed, to ``source``."""
    return f"""(
        SELECT *, list_reverse(json_keys(doc)) AS keys,
               list_reverse(json_extract_string(doc, '$.*')) AS vals
        FROM (SELECT *, CASE WHEN {json_type("payload")} = 'OBJECT' THEN payload END AS doc
              FROM {source}))"""


def value_of(key: str) -> str:
    """Return SQL that looks up the string value of ``key`` in a ``parsed`` row."""
    return f"vals[list_position(keys, '{key}')]"


def curated(source: str, *passthrough_cols: str) -> str:
    """Return a subquery that curates the payloads in ``source`` into silver rows."""
    transforms = {
        "country": clean_country,
        "state": clean_state,
        "longitude": number,
        "latitude": number,
    }
    columns = [
        transforms.get(name, "coalesce({}, '')".format)(value_of(name)) + f" AS {name}"
        for name in LISTINGS.schema.names
    ]
    return f"(SELECT {', '.join([*passthrough_cols, *columns])} FROM {parsed(source)})"


def document_payloads(source: str) -> str:
    """Return a subquery exploding ``text`` into a ``payload`` per record; one null if malformed."""
    return f"""(
        SELECT * EXCLUDE (text), unnest(CASE {json_type("text")}
            WHEN 'OBJECT' THEN [text]
            WHEN 'ARRAY' THEN CASE WHEN list_has_all(['OBJECT'], json_type(text, '$[*]'))
                                   THEN json_extract_string(text, '$[*]') ELSE [NULL] END
            ELSE [NULL] END) AS payload
        FROM {source} WHERE NOT regexp_full_match(text, '[ \\t\\r\\n]*'))"""


def distance(left: str, right: str) -> str:
    """Return SQL for the haversine distance in km between the points of two table aliases."""
    return f"""2 * 6371 * asin(sqrt(least(1,
        pow(sin(radians({right}.latitude - {left}.latitude) / 2), 2)
        + cos(radians({left}.latitude)) * cos(radians({right}.latitude))
        * pow(sin(radians({right}.longitude - {left}.longitude) / 2), 2))))"""


def neighbours(radius_km: float) -> str:
    """Return a subquery of ordered pairs of distinct ids in ``points`` within ``radius_km``."""
    return f"""(
        SELECT a.id, b.id AS neighbour_id, {distance("a", "b")} AS distance_km
        FROM points a JOIN points b
          ON b.latitude BETWEEN a.latitude - {radius_km / 111} AND a.latitude + {radius_km / 111}
        WHERE a.id <> b.id AND distance_km <= {radius_km})"""


LATEST_RECORDS = """(
    SELECT * FROM bronze_records
    WHERE snapshot_date = (SELECT max(snapshot_date) FROM bronze_records))"""

STORED_SILVER = """(
    SELECT * REPLACE (nullif(country, '') AS country, nullif(state, '') AS state)
    FROM silver_listings)"""

CLEANED_ARCHIVE = f"""(
    SELECT * REPLACE ({clean_country()} AS country, {clean_state()} AS state,
                      coalesce(brewery_type, '') AS brewery_type)
    FROM listing_snapshots)"""

DEDUPLICATED_SNAPSHOTS = """(
    SELECT * FROM listing_snapshots WHERE id <> ''
    QUALIFY row_number() OVER (PARTITION BY id, snapshot_date ORDER BY row_no DESC) = 1)"""

POINTS = f"""(
    SELECT id, latitude, longitude FROM silver_listings WHERE id <> '' AND {VALID_POINT}
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY latitude, longitude) = 1)"""

FIELD_TYPES = f"""(
    SELECT snapshot_date, {value_of("id")} AS id, field, types[list_position(keys, field)] AS type,
           vals[list_position(keys, field)] AS text
    FROM (SELECT *, list_reverse(json_type(doc, '$.*')) AS types,
                 unnest(list_distinct(keys)) AS field
          FROM {parsed("bronze_records")}))"""

INFERRED_TYPES = f"""(
    SELECT snapshot_date, field,
           CASE string_agg(DISTINCT kind, ' ' ORDER BY kind)
               WHEN 'long' THEN 'long' WHEN 'double' THEN 'double' WHEN 'double long' THEN 'double'
               WHEN 'BOOLEAN' THEN 'boolean' WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'struct'
               ELSE 'string' END AS inferred_type,
           count(*) AS present_count, count(*) - count(kind) AS null_count
    FROM (SELECT *, CASE WHEN type LIKE '%INT' AND try_cast(text AS BIGINT) IS NOT NULL
                             THEN 'long'
                         WHEN type LIKE '%INT' OR type = 'DOUBLE' THEN 'double'
                         ELSE nullif(type, 'NULL') END AS kind
          FROM {FIELD_TYPES})
    GROUP BY snapshot_date, field)"""


def calendar(table: str) -> str:
    """Return a subquery of a table's numbered snapshot dates with their previous and next dates."""
    return f"""(
        SELECT snapshot_date, row_number() OVER days AS date_no,
               lag(snapshot_date) OVER days AS previous_date,
               lead(snapshot_date) OVER days AS next_date
        FROM (SELECT DISTINCT snapshot_date FROM {table})
        WINDOW days AS (ORDER BY snapshot_date))"""


# Leading WITH clause defining CTEs for the API log's pages, attempts and records.
WITH_ATTEMPTS = f"""
WITH pages AS (
    SELECT *, CASE
        WHEN http_status IS NULL THEN 'no_response'
        WHEN http_status >= 400 THEN 'http_error'
        WHEN records > 0 THEN 'data'
        WHEN (CASE WHEN json_valid(body) THEN json(body)::VARCHAR END) IN ('[]', '{{}}', 'null')
            THEN 'complete'
        ELSE 'bad_body' END AS kind
    FROM (SELECT DISTINCT *, CASE WHEN json_valid(body) THEN json_array_length(body) END AS records
          FROM api_pages)
), stops AS (
    SELECT feed_id, run_date, attempt_no, min(page_no)::INTEGER AS stop_page
    FROM (SELECT feed_id, run_date, attempt_no, 1 AS page_no FROM pages
          UNION SELECT feed_id, run_date, attempt_no, page_no + 1 FROM pages
                WHERE kind = 'data' AND page_no >= 1
          EXCEPT SELECT feed_id, run_date, attempt_no, page_no FROM pages WHERE kind = 'data')
    GROUP BY ALL
), attempts AS (
    SELECT feed_id, run_date, attempt_no, stop_page,
           coalesce(max(kind) FILTER (page_no = stop_page), 'missing_page') AS outcome,
           coalesce(sum(records) FILTER (page_no >= 1 AND page_no < stop_page), 0)::BIGINT
               AS records_read,
           count(*) FILTER (page_no > stop_page) AS ignored_pages,
           max(requested_at) FILTER (page_no BETWEEN 1 AND stop_page) AS last_request
    FROM pages JOIN stops USING (feed_id, run_date, attempt_no)
    GROUP BY ALL
), stored_attempts AS (
    SELECT * FROM attempts WHERE outcome = 'complete'
    QUALIFY attempt_no = max(attempt_no) OVER (PARTITION BY feed_id, run_date)
), records AS (
    SELECT feed_id, run_date, attempt_no, page_no, unnest(range(records::BIGINT)) AS place,
           unnest(json_extract(body, '$[*]'))::VARCHAR AS payload
    FROM pages JOIN attempts USING (feed_id, run_date, attempt_no)
    WHERE outcome = 'complete' AND page_no >= 1 AND page_no < stop_page
), stored_records AS (
    SELECT * FROM records SEMI JOIN stored_attempts USING (feed_id, run_date, attempt_no)
)"""
