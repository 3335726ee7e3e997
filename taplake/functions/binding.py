"""Helpers for reusing an expensive value within a single expression."""

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, no matter how often ``body`` references it.

    Spark eliminates common subexpressions in projections, but not in filters, generators or
    lambdas, where a JSON string would be reparsed on every reference.
    """
    return F.transform(F.array(value), body)[0]


def array_literal(values: list, schema: str) -> Column:
    """Build a nested array from one literal; ``lit`` would make a JVM call per element."""
    return F.from_json(F.lit(json.dumps(values)), schema, {"mode": "FAILFAST"})
