"""Reports on the directory's composition. A null country or state forms its own group."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taplake.functions.contact import extract_website_host
from taplake.functions.text import empty_to_null, trim_and_lower, is_non_empty, words
from taplake.operators.skew import null_safe_join, top_k
from taplake.workspace import materialize

_LOCATION_KEYS = ["country", "state"]
_GROUP_KEYS = [*_LOCATION_KEYS, "brewery_type"]
_DIGEST_PREFIX_LENGTH = 4


def rollup(listings: DataFrame) -> DataFrame:
    """Count rows and distinct ids at the type, state, country and grand total levels."""
    level = (
        F.when(F.grouping("country") == 1, "total")
        .when(F.grouping("state") == 1, "country")
        .when(F.grouping("brewery_type") == 1, "state")
        .otherwise("type")
    )
    level_counts = listings.rollup(*_GROUP_KEYS).agg(
        level.alias("level"),
        F.count("*").alias("brewery_count"),
        F.count_distinct(empty_to_null(F.col("id"))).alias("distinct_ids"),
    )
    # Spark's rollup has no total row for empty input.
    count_cols = ["brewery_count", "distinct_ids"]
    zero_total = listings.sparkSession.range(1, numPartitions=1).select(
        F.lit("total").alias("level"), *(F.lit(0).alias(name) for name in count_cols)
    )
    return (
        level_counts.unionByName(zero_total, allowMissingColumns=True)
        .groupBy("level", *_GROUP_KEYS)
        .agg(*(F.sum(name).alias(name) for name in count_cols))
    )


def type_concentration(listings: DataFrame) -> DataFrame:
    """Compute each type's state share and location quotient (state share / country share)."""
    counts = materialize(
        listings.groupBy(*_GROUP_KEYS).agg(F.count("*").alias("brewery_count"))
    )

    def sum_by(alias: str, *keys: str) -> DataFrame:
        return counts.groupBy(*keys).agg(F.sum("brewery_count").alias(alias))

    type_totals = null_safe_join(
        sum_by("type_rows", "country", "brewery_type"),
        sum_by("country_rows", "country"),
        ["country"],
    )
    state_types = null_safe_join(
        sum_by("state_rows", *_LOCATION_KEYS), type_totals, ["country"]
    )
    count = F.coalesce("brewery_count", F.lit(0))
    state_share = count / F.col("state_rows")
    return null_safe_join(state_types, counts, _GROUP_KEYS, "left").select(
        *_GROUP_KEYS,
        count.alias("brewery_count"),
        state_share.alias("state_share"),
        (state_share / (F.col("type_rows") / F.col("country_rows"))).alias(
            "location_quotient"
        ),
    )


def find_top_cities(listings: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` cities per state by distinct id count, ignoring case in city names."""
    city_counts = materialize(
        listings.withColumn("city", trim_and_lower(F.col("city")))
        .filter(is_non_empty(F.col("city")) & is_non_empty(F.col("id")))
        .groupBy(*_LOCATION_KEYS, "city")
        .agg(F.count_distinct("id").alias("brewery_count"))
    )
    totals = city_counts.groupBy(*_LOCATION_KEYS).agg(
        F.sum("brewery_count").alias("state_count")
    )
    top_cities = top_k(
        city_counts, _LOCATION_KEYS, [F.desc("brewery_count"), "city"], k, "city_rank"
    )
    share = F.col("brewery_count") / F.col("state_count")
    return null_safe_join(top_cities, totals, _LOCATION_KEYS).select(
        *_LOCATION_KEYS,
        "city_rank",
        "city",
        "brewery_count",
        share.alias("state_share"),
    )


def website_chains(listings: DataFrame) -> DataFrame:
    """Return website hosts shared by multiple listings, with their country and state counts."""
    country, state = map(F.col, _LOCATION_KEYS)
    full_location = F.when(
        country.isNotNull() & state.isNotNull(), F.struct(country, state)
    )
    return (
        listings.filter(is_non_empty(F.col("id")))
        .withColumn("host", extract_website_host(F.col("website_url")))
        .groupBy("host")
        .agg(
            F.count_distinct(F.when(F.col("host").isNotNull(), F.col("id"))).alias(
                "listing_count"
            ),
            F.count_distinct(country).alias("country_count"),
            F.count_distinct(full_location).alias("state_count"),
        )
        .filter(F.col("listing_count") >= 2)
    )


def find_frequent_words(
    df: DataFrame, column: str, min_share: float = 0.01
) -> DataFrame:
    """Return words found in at least ``min_share`` of non-null values, with their row counts.

    Counts are exact. Frequent words are combined map-side and the rest distribute evenly,
    which scales better than merging a sketch on a single node.
    """
    # Append a null sentinel token to every row; its count is the total number of non-null rows.
    tokens = F.array_append(
        F.array_distinct(words(F.col(column))), F.lit(None).cast("string")
    )
    counts = materialize(
        df.filter(F.col(column).isNotNull())
        .groupBy(column)
        .count()
        .select(F.explode(tokens).alias("word"), "count")
        .groupBy("word")
        .agg(F.sum("count").alias("rows"))
    )
    total_rows = counts.filter(F.col("word").isNull()).select("rows").scalar()
    return counts.filter(
        F.col("word").isNotNull() & (F.col("rows") / total_rows >= min_share)
    )


def stratified_sample(listings: DataFrame, sampling_factor: int = 50) -> DataFrame:
    """Sample the ceil(n / ``sampling_factor``) ids with the lowest SHA-256 digests per location.

    Digests are uniform, so their prefixes split a location of any size into even, ordered
    buckets. Bucket counts determine which to sample from, and ids are ranked only within a bucket.
    """
    bucketed_ids = materialize(
        listings.filter(is_non_empty(F.col("id")))
        .select(*_LOCATION_KEYS, "id")
        .distinct()
        .withColumn("slice", F.substring(F.sha2("id", 256), 1, _DIGEST_PREFIX_LENGTH))
    )
    stratum_window = Window.partitionBy(*_LOCATION_KEYS)
    bucket_keys = [*_LOCATION_KEYS, "slice"]
    sample_size = F.ceil(F.col("stratum_size") / sampling_factor)
    preceding_count = F.sum("count").over(stratum_window.orderBy("slice")) - F.col(
        "count"
    )
    bucket_quotas = (
        bucketed_ids.groupBy(*bucket_keys)
        .count()
        .withColumn("stratum_size", F.sum("count").over(stratum_window))
        .withColumn("quota", sample_size - preceding_count)
        .filter(F.col("quota") > 0)
    )
    rank = F.row_number().over(
        Window.partitionBy(*bucket_keys).orderBy(F.sha2("id", 256))
    )
    return (
        null_safe_join(bucketed_ids, bucket_quotas, bucket_keys)
        .withColumn("rank", rank)
        .filter(F.col("rank") <= F.col("quota"))
        .select(
            *_LOCATION_KEYS,
            "id",
            "stratum_size",
            (F.col("stratum_size") / sample_size).alias("weight"),
        )
    )
