"""Map each country and state to a canonical spelling.

Silver cleaning treats case variants as different locations and strips non-Latin names. Here,
spellings refer to the same location if they differ only in case, whitespace, punctuation or
Unicode composition; accents and leading zeros remain significant.
"""

import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from taplake.operators.skew import null_safe_join, most_frequent_value
from taplake.sources.lake import Table
from taplake.workspace import materialize

LOCATION_LOOKUP = Table(
    "silver/canonical_locations",
    StructType(
        [
            *(
                StructField(c, StringType())
                for c in ("raw_country", "raw_state", "country", "state")
            ),
            *(StructField(c, LongType()) for c in ("row_count", "location_rows")),
        ]
    ),
)


def _normalize_spelling(column: str) -> Column:
    """Normalize to lowercase NFC, keeping only letters, combining marks and digits.

    Spark has no Unicode normalization, so that step runs in a Python UDF, on distinct pairs only.
    """

    def to_lower_nfc(texts: pa.Array) -> pa.Array:
        normalized = (
            unicodedata.normalize("NFC", text or "") for text in texts.to_pylist()
        )
        return pa.array(map(str.lower, normalized), pa.string())

    return F.regexp_replace(
        F.arrow_udf(to_lower_nfc, "string")(column), r"[^\p{L}\p{M}\p{Nd}]+", ""
    )


def _select_canonical_spellings(
    pairs: DataFrame, keys: list[str], name: str
) -> DataFrame:
    """Return each key's most frequent raw spelling as ``name``, with its ``location_rows``."""
    spellings = pairs.groupBy(*keys, f"raw_{name}").agg(
        F.sum("row_count").alias("uses")
    )
    canonical = F.when(
        F.col(keys[-1]) != "", most_frequent_value(f"raw_{name}", "uses")
    )
    return spellings.groupBy(*keys).agg(
        canonical.alias(name), F.sum("uses").alias("location_rows")
    )


def build_location_lookup(df: DataFrame) -> DataFrame:
    """Map each raw ``country`` and ``state`` pair to its location's most frequent spellings."""
    counts = (
        df.groupBy("country", "state")
        .count()
        .toDF("raw_country", "raw_state", "row_count")
    )
    keys = {
        f"{name}_key": _normalize_spelling(f"raw_{name}")
        for name in ("country", "state")
    }
    pairs = materialize(counts.withColumns(keys))
    countries = _select_canonical_spellings(pairs, ["country_key"], "country").drop(
        "location_rows"
    )
    with_states = null_safe_join(
        pairs, _select_canonical_spellings(pairs, list(keys), "state"), list(keys)
    )
    return null_safe_join(with_states, countries, ["country_key"]).select(
        *LOCATION_LOOKUP.schema.names
    )
