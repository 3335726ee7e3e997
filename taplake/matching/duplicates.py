"""Find near-duplicate listings and group listings that share an operator."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taplake.functions.contact import phone_key, site_key
from taplake.functions.text import (
    trim_and_lower,
    is_non_empty,
    normalize_alphanumeric,
    trigrams,
)
from taplake.operators.components import group_ids, build_edges_by_key
from taplake.operators.similarity import (
    SETS_PER_TILE,
    explode_tiles,
    find_similar_pairs,
    assign_tile,
)
from taplake.operators.skew import null_safe_join, ensure_parallelism
from taplake.workspace import materialize

_CITY_COLUMNS = ["country", "state", "city"]


def near_duplicates(
    listings: DataFrame,
    threshold: Fraction = Fraction(7, 10),
    tile_size: int = SETS_PER_TILE,
) -> DataFrame:
    """Return all id pairs in the same city whose names meet the trigram similarity threshold.

    Names are deduplicated per city before comparison. Matched names are joined back to ids in
    tiles to avoid skew, spreading the pairs for a very common name across many tasks.
    """
    name_key = [*_CITY_COLUMNS, "name"]
    normalized = materialize(
        ensure_parallelism(
            listings.select("id", *name_key).filter(is_non_empty(F.col("id")))
        )
        .withColumns(
            {
                "city": trim_and_lower(F.col("city")),
                "name": normalize_alphanumeric(F.col("name")),
            }
        )
        .distinct()
    ).filter(is_non_empty(F.col("city")) & (F.length("name") >= 3))
    names = materialize(
        normalized.groupBy(*name_key)
        .agg(F.count("*").alias("ids"))
        .withColumns(
            {
                "tokens": trigrams(F.col("name")),
                "set_no": F.monotonically_increasing_id(),
            }
        )
    )

    name_struct = F.struct("ids", "set_no")
    exact_matches = names.filter(F.col("ids") > 1).select(
        name_struct, name_struct, F.lit(1.0)
    )
    pairs = find_similar_pairs(
        names.drop("name"), _CITY_COLUMNS, threshold, tile_size
    ).union(exact_matches)
    id_lookup = null_safe_join(normalized, names.drop("tokens"), name_key).select(
        "set_no", assign_tile("id", F.col("ids"), tile_size), "id"
    )
    for suffix in ("a", "b"):
        side = F.col(suffix)
        join_keys = {
            f"set_{suffix}": side["set_no"],
            f"tile_{suffix}": explode_tiles(side["ids"], tile_size),
        }
        pairs = null_safe_join(
            pairs.withColumns(join_keys),
            id_lookup.toDF(*join_keys, f"id_{suffix}"),
            list(join_keys),
        )
    id_columns = ("id_a", "id_b")
    return (
        pairs.filter(F.col("id_a") != F.col("id_b"))
        .groupBy(
            F.least(*id_columns).alias("id_a"), F.greatest(*id_columns).alias("id_b")
        )
        .agg(F.max("similarity").alias("similarity"))
    )


def group_by_shared_contact(listings: DataFrame) -> DataFrame:
    """Group ids into connected components linked by shared phone numbers or websites."""
    valid_listings = listings.filter(is_non_empty(F.col("id")))
    # Phone keys contain only digits and site keys contain a dot, so the two cannot collide.
    contacts = F.array(phone_key(F.col("phone")), site_key(F.col("website_url")))
    id_contacts = materialize(
        valid_listings.withColumn("contacts", contacts).select(
            "id", F.explode_outer("contacts").alias("contact")
        )
    )
    return group_ids(
        valid_listings.select("id").distinct(),
        build_edges_by_key(id_contacts.dropna(), ["contact"]),
    )
