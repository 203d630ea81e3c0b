"""Imputation, scaling and one-hot encoding, fitted on training data and applied to any dataset."""

import json
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    concat_ws,
    from_json,
    lit,
    nanvl,
    nullifzero,
    when,
    zeroifnull,
)

from cartilha.functions.codes import decode
from cartilha.operators.ordering import add_row_numbers
from cartilha.operators.quantiles import medians
from cartilha.operators.reshape import melt


@dataclass(frozen=True)
class Encoding:
    """Fitted preprocessing parameters. The design vector has numeric features, then indicators.

    ``medians`` covers the numeric features with at least one training value; the rest are dropped.
    ``scaling`` holds a centre and a scale for each of them, or is empty if scaling is disabled.
    ``categories`` lists the values of each categorical feature in code-point order, nulls last.
    """

    medians: dict[str, float] = field(default_factory=dict)
    scaling: dict[str, list[float]] = field(default_factory=dict)
    categories: dict[str, list[str | None]] = field(default_factory=dict)

    @classmethod
    def learn(
        cls,
        df: DataFrame,
        numeric: Sequence[str] = (),
        categorical: Sequence[str] = (),
        scaled: bool = False,
        weight: Column | None = None,
        max_indicators: int | None = None,
    ) -> "Encoding":
        """Fit the encoding on ``df``, counting each row as ``weight`` training rows.

        Every category gets an indicator. Raises ``ValueError`` if the total exceeds
        ``max_indicators``, which guards against an id column mistakenly declared categorical.
        """
        weight = lit(1) if weight is None else weight
        feature_medians = medians(df, numeric, weight)
        scaling = (
            _fit_scaling(df, feature_medians, weight)
            if scaled and feature_medians
            else {}
        )
        categories = (
            _fit_categories(df, categorical, max_indicators) if categorical else {}
        )
        return cls(feature_medians, scaling, categories)

    @property
    def features(self) -> list[str]:
        """The raw input columns required to build the design vector."""
        return [*self.medians, *self.categories]

    @property
    def indicator_names(self) -> list[str]:
        return [
            f"{name}_{value}"
            for name, values in self.categories.items()
            for value in values
        ]

    @property
    def names(self) -> list[str]:
        """The name of each entry of the design vector."""
        return [*self.medians, *self.indicator_names]

    def filled(self, feature: str) -> Column:
        """Impute null and NaN values of a numeric feature with its median."""
        median = lit(self.medians[feature])
        return nanvl(coalesce(feature, median), median)

    def number(self, feature: str) -> Column:
        """Impute a numeric feature, and standardise it if scaling was fitted."""
        imputed = self.filled(feature)
        if not self.scaling:
            return imputed
        centre, scale = self.scaling[feature]
        return (imputed - centre) / scale

    def indicator_places(self) -> dict[str, dict[str | None, int]]:
        """Map each categorical feature and value to its index among all indicators."""
        indices, start = {}, 0
        for name, values in self.categories.items():
            indices[name] = {value: index for index, value in enumerate(values, start)}
            start += len(values)
        return indices

    def indicator_index(self, feature: str) -> Column:
        """Return the index of the feature's value among all indicators, or null if it is unseen."""
        indices = self.indicator_places()[feature]
        null_index = indices.pop(None, None)
        # A single JSON literal keeps the query plan small regardless of cardinality.
        categories = from_json(lit(json.dumps(list(indices))), "array<string>")
        value = col(feature)
        offset = nullifzero(array_position(categories, value.cast("string"))) - 1
        start = min(indices.values(), default=0)
        return when(value.isNull(), null_index).otherwise(start + offset).cast("int")

    def encode(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the design vector, an array of doubles, as ``output_col``."""
        blocks = [array(*map(self.number, self.medians))]
        for name, indices in self.indicator_places().items():
            offset = self.indicator_index(name) - min(indices.values(), default=0)
            one_hot = concat(
                _zeros(offset), array(lit(1.0)), _zeros(len(indices) - 1 - offset)
            )
            blocks.append(coalesce(one_hot, _zeros(len(indices))))
        return df.select(
            *df.columns, concat(*blocks).cast("array<double>").alias(output_col)
        )


def _zeros(count: Column | int) -> Column:
    return array_repeat(lit(0.0), count)


def _fit_scaling(
    df: DataFrame, feature_medians: dict[str, float], weight: Column
) -> dict[str, list[float]]:
    """Compute the mean and population standard deviation after imputation. Constants get scale 1."""
    # The mean is within one standard deviation of the median, so moments about the median
    # are numerically stable, and they are exactly 0 for a constant feature.
    long_df = melt(
        df.withColumn("_rows", weight), list(feature_medians), keep=["_rows"]
    )
    deviation = zeroifnull(col("value") - decode(col("feature"), feature_medians))
    n_rows = col("_rows")
    moments = long_df.groupBy("feature").agg(
        F.sum(n_rows * deviation) / F.sum(n_rows),
        F.sum(n_rows * deviation * deviation) / F.sum(n_rows),
    )
    return {
        name: [feature_medians[name] + m1, max(m2 - m1**2, 0.0) ** 0.5 or 1.0]
        for name, m1, m2 in sorted(moments.collect())
    }


def _distinct_categories(df: DataFrame, features: Sequence[str]) -> DataFrame:
    return df.unpivot([], list(features), "feature", "value").distinct()


def _fit_categories(
    df: DataFrame, features: Sequence[str], limit: int | None
) -> dict[str, list[str | None]]:
    """Collect each feature's categories. They fit in memory, with one per design vector entry."""
    categories_df = _distinct_categories(df, features)
    if limit is not None and categories_df.count() > limit:
        raise ValueError(f"{', '.join(features)} have over {limit} values between them")
    rows = sorted(
        categories_df.collect(), key=lambda row: (row.value is None, row.value or "")
    )
    return {
        name: [row.value for row in rows if row.feature == name] for name in features
    }


def indicator_table(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return each ``feature`` and ``value`` with the ``index`` and ``name`` of its indicator.

    Indices follow design vector order. The table is never collected, so it can be any size.
    """
    feature_index = decode(col("feature"), {name: i for i, name in enumerate(features)})
    numbered_df = add_row_numbers(
        _distinct_categories(df, features), [feature_index, asc_nulls_last("value")]
    )
    return numbered_df.select(
        "feature",
        "value",
        (col("position") - 1).cast("int").alias("index"),
        concat_ws("_", "feature", coalesce("value", lit("None"))).alias("name"),
    )
