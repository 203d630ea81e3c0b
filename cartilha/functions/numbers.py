"""Flag, sum, rate and binning expressions with explicit null handling."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    get,
    greatest,
    isnan,
    lit,
    try_divide,
    when,
)


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null, as Spark includes NaN in averages and sorts it above all numbers."""
    return when(~isnan(value), value)


def clip(value: Column, lower: float, upper: float) -> Column:
    """Clamp a value to its bounds to guard against floating-point error. Nulls are preserved."""
    return when(value < lower, lower).when(value > upper, upper).otherwise(value)


def to_flag(condition: Column) -> Column:
    """Cast a boolean condition to a 0/1 flag, preserving nulls."""
    return condition.cast("int")


def any_flag(*flags: Column) -> Column:
    """Return 1 if any of the 0/1 flags is set, otherwise 0. Null flags are treated as 0."""
    return greatest(lit(0), *flags)


def total(value: Column | str, where: Column | None = None) -> Column:
    """Sum over the rows matching ``where``, returning 0 if there are no non-null values."""
    value = col(value) if isinstance(value, str) else value
    return coalesce(F.sum(value if where is None else when(where, value)), lit(0))


def count_where(condition: Column, frequency: Column | None = None) -> Column:
    """Count the rows matching the condition, optionally weighted by ``frequency``."""
    return (
        count_if(condition) if frequency is None else total(frequency, where=condition)
    )


def weighted_rate(outcome: Column, weight: Column) -> Column:
    """Aggregate to the weighted share of true outcomes, or null if no weight is positive."""
    return try_divide(total(weight, where=outcome), F.sum(weight))


def bin_index(value: Column, inner_edges: Sequence[float]) -> Column:
    """Return the bin index, defined as the number of edges strictly below the value.

    Bins are therefore right-closed, and equal values always fall in the same bin.
    """
    return sum(
        (to_flag(value > edge) for edge in inner_edges), when(value.isNotNull(), 0)
    )


def bin_label(value: Column, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Return the label of the right-closed bin containing the value, or null if out of range."""
    if len(edges) != len(labels) + 1:
        raise ValueError("Bands need one more edge than they have names")
    return get(lit(list(labels)), bin_index(value, edges) - 1)
