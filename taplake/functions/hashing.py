"""Compact hash fingerprints for wide values."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def fingerprint(*columns: Column | str) -> Column:
    """Compute a 64-bit hash of the columns, adding null flags because Spark's hash skips nulls."""
    return F.xxhash64(*columns, *map(F.isnull, columns))
