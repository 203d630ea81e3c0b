"""Column expressions for years, editions and dates."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    date_from_unix_date,
    floor,
    unix_seconds,
    when,
)

_SECONDS_PER_DAY = 86_400


def prior_edition(period: Column, editions: Iterable[int]) -> Column:
    """Return the latest edition strictly before the period, or null if there is none."""
    candidates = (
        when(period > edition, edition) for edition in sorted(editions, reverse=True)
    )
    return coalesce(*candidates).cast("bigint")


def to_utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )
