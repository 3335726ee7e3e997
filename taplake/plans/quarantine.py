"""Validate raw records, writing valid ones to silver and quarantining the rest."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from taplake.errors import CountMismatchError
from taplake.feed import LISTINGS, PAYLOAD, RECORD_NO, SNAPSHOT_DATE
from taplake.functions.text import is_non_empty, trim_spaces
from taplake.operators.conform import curated_fields, parse_payloads
from taplake.operators.skew import ensure_parallelism
from taplake.sources.lake import Lake, Table
from taplake.workspace import materialize

ACCEPTED = Table(
    "silver/listings_accepted", LISTINGS.dated_silver.schema, ("snapshot_date",)
)
REJECTED = Table(
    "quarantine/listings",
    StructType(
        [RECORD_NO, SNAPSHOT_DATE, StructField("reason", StringType()), PAYLOAD]
    ),
    ("snapshot_date",),
)


def rejection_reason(record: Column) -> Column:
    """Return the first validation failure for a parsed record, or null if it is valid.

    A state that becomes empty after cleaning, such as a non-Latin name, is still valid.
    """
    return (
        F.when(record.isNull(), "malformed")
        .when(~is_non_empty(record["id"]), "no_id")
        .when(~is_non_empty(trim_spaces(record["country"])), "no_country")
        .when(~is_non_empty(record["state"]), "no_state")
    )


def split_records(lake: Lake, records: DataFrame) -> None:
    """Overwrite the input dates in ``ACCEPTED`` and ``REJECTED``, parsing each record only once."""
    input_count, days = records.agg(
        F.count("*"), F.collect_set("snapshot_date")
    ).first()
    is_rejected = F.col("reason").isNotNull()
    validated = materialize(
        parse_payloads(ensure_parallelism(records), LISTINGS.schema.names)
        .withColumn("reason", rejection_reason(F.col("record")))
        .withColumn("payload", F.when(is_rejected, F.col("payload")))
        .select(*REJECTED.schema.names, *curated_fields(LISTINGS))
    )
    lake.replace_days(ACCEPTED, validated.filter(~is_rejected), days)
    lake.replace_days(REJECTED, validated.filter(is_rejected), days)

    output_count = sum(
        lake.read_days(table, days).count() for table in (ACCEPTED, REJECTED)
    )
    if output_count != input_count:
        raise CountMismatchError(
            f"{input_count} records were offered, but {output_count} are stored"
        )
