"""Feed schemas and the lake table definitions derived from them."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from taplake.functions.text import strip_special_characters, trim_spaces
from taplake.sources.lake import Table

SNAPSHOT_DATE = StructField("snapshot_date", DateType())
RECORD_NO = StructField("record_no", LongType())
PAYLOAD = StructField("payload", StringType())

# Each bronze row holds the raw JSON payload and any available lineage metadata.
_BRONZE_SCHEMA = StructType(
    [
        SNAPSHOT_DATE,
        StructField("feed_id", LongType()),
        StructField("attempt_no", IntegerType()),
        StructField("file_path", StringType()),
        StructField("record_pos", LongType()),
        PAYLOAD,
    ]
)


@dataclass(frozen=True)
class Feed:
    """A source of flat JSON records.

    Attributes:
        name: the base directory name of the feed's tables in each layer.
        schema: the silver schema. Non-nullable fields are monitored by the quality
            reports; rows with nulls in them are not dropped.
        key: the column that identifies a record and is counted in gold.
        partition_by: the partition columns of the silver table.
        group_by: the grouping columns of the gold aggregation.
        count_name: the name of the count column in gold.
        cleaners: per-column cleaning functions, applied after conforming to the schema.
    """

    name: str
    schema: StructType
    key: str
    partition_by: tuple[str, ...]
    group_by: tuple[str, ...]
    count_name: str
    cleaners: Mapping[str, Callable[[Column], Column]] = field(default_factory=dict)

    def __post_init__(self) -> None:
        referenced_columns = {
            self.key,
            *self.partition_by,
            *self.group_by,
            *self.cleaners,
        }
        if missing := referenced_columns - set(self.schema.names):
            raise ValueError(
                f"columns missing from the schema of {self.name}: {sorted(missing)}"
            )

    @property
    def required(self) -> list[str]:
        """The names of the non-nullable columns."""
        return [column.name for column in self.schema if not column.nullable]

    @property
    def bronze(self) -> Table:
        """Raw records as gzipped JSON Lines, partitioned by snapshot date."""
        path = f"bronze/{self.name}"
        return Table(
            path, _BRONZE_SCHEMA, ("snapshot_date",), format="json", compression="gzip"
        )

    @property
    def silver(self) -> Table:
        """The latest snapshot, typed and cleaned."""
        return Table(
            f"silver/{self.name}", self.schema, self.partition_by, cluster=True
        )

    @property
    def dated_silver(self) -> Table:
        """Typed and cleaned records for all snapshot dates, with their bronze record numbers."""
        schema = StructType([RECORD_NO, SNAPSHOT_DATE, *self.schema])
        return Table(f"silver/{self.name}_by_date", schema, ("snapshot_date",))

    @property
    def gold(self) -> Table:
        """Aggregated counts for the latest snapshot."""
        group_fields = [self.schema[name] for name in self.group_by]
        schema = StructType([*group_fields, StructField(self.count_name, LongType())])
        return Table(f"gold/{self.name}_counts", schema)

    @property
    def dated_gold(self) -> Table:
        """Aggregated counts for each snapshot date."""
        schema = StructType([SNAPSHOT_DATE, *self.gold.schema])
        return Table(f"gold/{self.name}_counts_by_date", schema, ("snapshot_date",))


# The worldwide brewery directory feed, with fields in silver column order.
LISTINGS = Feed(
    name="listings",
    schema=StructType(
        [
            StructField("id", StringType(), nullable=False),
            StructField("name", StringType()),
            StructField("brewery_type", StringType()),
            StructField("address_1", StringType()),
            StructField("address_2", StringType()),
            StructField("address_3", StringType()),
            StructField("city", StringType()),
            StructField("state_province", StringType()),
            StructField("postal_code", StringType()),
            StructField("country", StringType(), nullable=False),
            StructField("longitude", DoubleType()),
            StructField("latitude", DoubleType()),
            StructField("phone", StringType()),
            StructField("website_url", StringType()),
            StructField("state", StringType(), nullable=False),
            StructField("street", StringType()),
        ]
    ),
    key="id",
    partition_by=("country", "state"),
    group_by=("country", "state", "brewery_type"),
    count_name="brewery_count",
    cleaners={"country": trim_spaces, "state": strip_special_characters},
)
