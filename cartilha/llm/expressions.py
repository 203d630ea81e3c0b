"""Helpers for column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, transform


def bind_once(value: Column, fn: Callable[[Column], Column]) -> Column:
    """Return ``fn(value)``, evaluating ``value`` once. Spark would recompute it inside lambdas."""
    return transform(array(value), lambda x: fn(x))[0]
