"""Convert raw records to typed, cleaned rows without dropping, merging or shuffling any."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from taplake.feed import Feed
from taplake.functions.json_text import parse_object_fields
from taplake.functions.text import parse_double, empty_to_null, null_to_empty


def _conform_column(
    value: Column, source_type: DataType | None, target_type: DataType
) -> Column:
    if source_type is None:
        value = F.lit(None).cast(target_type)
    elif isinstance(source_type, (StructType, ArrayType, MapType)) and type(
        source_type
    ) is not type(target_type):
        value = (
            F.to_json(value)
            if target_type == StringType()
            else F.lit(None).cast(target_type)
        )
    elif source_type == StringType() and target_type == DoubleType():
        value = parse_double(value)
    elif source_type != target_type:
        value = value.try_cast(target_type)
    return null_to_empty(value) if target_type == StringType() else value


def _clean_column(value: Column, field: StructField, feed: Feed) -> Column:
    if cleaner := feed.cleaners.get(field.name):
        value = cleaner(value)
    # Empty partition values are read back from storage as null. Apply the same conversion here
    # so results are identical with or without a write/read round trip.
    if field.name in feed.partition_by and field.dataType == StringType():
        value = empty_to_null(value)
    return value


def conform(df: DataFrame, schema: StructType, keep: Sequence[str] = ()) -> DataFrame:
    """Return the ``keep`` columns followed by exactly the schema's columns, in schema order.

    Column names are case-sensitive. Failed casts and missing columns become null,
    and null strings become ``''``.
    """
    source_types = {field.name: field.dataType for field in df.schema}
    columns = [
        _conform_column(
            F.col(field.name), source_types.get(field.name), field.dataType
        ).alias(field.name)
        for field in schema
    ]
    return df.select(*keep, *columns)


def curate_text(text: Column, name: str, feed: Feed) -> Column:
    """Cast and clean raw text into the silver column ``name``."""
    field = feed.schema[name]
    return _clean_column(
        _conform_column(text, StringType(), field.dataType), field, feed
    ).alias(name)


def curate(df: DataFrame, feed: Feed, keep: Sequence[str] = ()) -> DataFrame:
    """Conform parsed rows to the feed's schema and apply its cleaners."""
    columns = [_clean_column(F.col(c.name), c, feed).alias(c.name) for c in feed.schema]
    return conform(df, feed.schema, keep).select(*keep, *columns)


def parse_payloads(records: DataFrame, names: Sequence[str]) -> DataFrame:
    """Parse the named keys of each ``payload`` as strings into ``record``, null if malformed."""
    return records.withColumn("record", parse_object_fields(F.col("payload"), names))


def curated_fields(feed: Feed, names: Sequence[str] | None = None) -> list[Column]:
    """Return all or the named silver columns from the ``record`` added by ``parse_payloads``."""
    return [
        curate_text(F.col("record")[name], name, feed)
        for name in names or feed.schema.names
    ]


def curate_payloads(
    records: DataFrame,
    feed: Feed,
    keep: Sequence[str] = (),
    names: Sequence[str] | None = None,
) -> DataFrame:
    """Convert each JSON ``payload`` to a silver row; malformed payloads produce blank rows.

    Spark cannot prune fields from a strict parse, so pass ``names`` if only a few are needed.
    """
    names = names or feed.schema.names
    return parse_payloads(records, names).select(*keep, *curated_fields(feed, names))
