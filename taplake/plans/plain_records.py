"""Store snapshots as portable JSON Lines and read them as tables with an inferred schema."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from taplake.errors import LakeError
from taplake.feed import PAYLOAD, SNAPSHOT_DATE, Feed
from taplake.functions.json_text import (
    get_fields_by_position,
    is_object,
    parse_object_fields,
    remove_line_breaks,
)
from taplake.operators.calendar import distinct_dates
from taplake.operators.skew import ensure_parallelism
from taplake.reports.raw_quality import infer_schema
from taplake.sources.lake import Lake, Table

MAX_COLUMNS = 10_000
INFERRED_TYPE = "inferred_type"
# Maps each inferred type to its Spark SQL type and its value column in long format.
# Arrays and structs stay JSON strings because their nested schemas can vary between records.
_STORAGE_BY_TYPE = {
    "long": ("bigint", "long_value"),
    "double": ("double", "double_value"),
    "boolean": ("boolean", "boolean_value"),
    "string": ("string", "string_value"),
    "array": ("string", "nested_json"),
    "struct": ("string", "nested_json"),
}


def plain_records_table(feed: Feed) -> Table:
    """Return the date-partitioned table with one JSON object per line and no envelope."""
    schema = StructType([SNAPSHOT_DATE, PAYLOAD])
    return Table(f"bronze/{feed.name}_plain", schema, ("snapshot_date",), format="text")


def non_objects_table(feed: Feed) -> Table:
    """Return the quarantine table for non-object payloads rejected by ``store_plain_records``."""
    schema = StructType([SNAPSHOT_DATE, PAYLOAD])
    return Table(f"quarantine/{feed.name}_non_objects", schema, ("snapshot_date",))


def store_plain_records(lake: Lake, feed: Feed, records: DataFrame) -> list[date]:
    """Overwrite each date partition in ``records`` with its JSON objects and return the dates."""
    days = distinct_dates(records)
    payload = F.col("payload")
    records = ensure_parallelism(records.select("snapshot_date", payload))
    lines = records.filter(is_object(payload)).withColumn(
        "payload", remove_line_breaks(payload)
    )
    lake.replace_days(plain_records_table(feed), lines, days)
    lake.replace_days(
        non_objects_table(feed), records.filter(~is_object(payload)), days
    )
    return days


def with_inferred_columns(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return the ``keep`` columns of one date's records, plus a typed column per top-level key.

    Types are inferred from all records and stored in each column's metadata. Keys are
    case-sensitive, so distinguishing ``id`` from ``ID`` requires ``spark.sql.caseSensitive``.
    """
    inferred = infer_schema(records).select("field", INFERRED_TYPE)
    types = dict(inferred.orderBy("field").take(MAX_COLUMNS + 1))
    if len(types) > MAX_COLUMNS:
        raise LakeError(
            f"records with over {MAX_COLUMNS} different keys do not make a table"
        )
    parsed = records.select(
        *keep, parse_object_fields(F.col("payload"), list(types)).alias("record")
    )
    columns = [
        text.cast(_STORAGE_BY_TYPE[dtype][0]).alias(
            name, metadata={INFERRED_TYPE: dtype}
        )
        for (name, dtype), text in zip(
            types.items(), get_fields_by_position(F.col("record"), len(types))
        )
    ]
    return parsed.select(*keep, *columns)


def unpivot_inferred_columns(df: DataFrame) -> DataFrame:
    """Unpivot the inferred columns to long format, with one row per non-null value."""
    nulls = {
        value_col: F.lit(None).cast(sql_type)
        for sql_type, value_col in _STORAGE_BY_TYPE.values()
    }

    def build_entry(name: str, dtype: str, value: Column) -> Column:
        fields = {
            "field": F.lit(name),
            INFERRED_TYPE: F.lit(dtype),
            **nulls,
            _STORAGE_BY_TYPE[dtype][1]: value,
        }
        return F.when(
            value.isNotNull(),
            F.struct(*(c.alias(field) for field, c in fields.items())),
        )

    # Seed the array with a null entry so it has a type even when there are no inferred columns.
    id_columns = []
    entries = [build_entry("", "string", nulls["string_value"])]
    for index, column in enumerate(df.schema):
        if dtype := column.metadata.get(INFERRED_TYPE):
            entries.append(build_entry(column.name, dtype, F.col(f"_{index}")))
        else:
            id_columns.append(F.col(f"_{index}").alias(column.name))
    renamed = df.toDF(*(f"_{index}" for index in range(len(df.columns))))
    return renamed.select(*id_columns, F.inline(F.array(*entries))).filter(
        F.col("field").isNotNull()
    )
