"""Column role definitions for feature tables."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cartilha.functions.numbers import nan_to_null


@dataclass(frozen=True)
class FeatureSpec:
    """Defines a model's feature columns and rejects those that would cause target leakage.

    IDs and keys would let a model memorise locations, and ``forbidden`` columns define the label.
    """

    row_id: str
    label: str
    weight: str
    keys: tuple[str, ...] = ()
    categorical: tuple[str, ...] = ()
    numeric: tuple[str, ...] = ()
    forbidden: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        # Spark resolves column names case-insensitively.
        feature_names = [name.lower() for name in self.features]
        reserved = (self.row_id, self.label, self.weight, *self.keys, *self.forbidden)
        if leaking_columns := [
            name for name in reserved if name.lower() in feature_names
        ]:
            raise ValueError(
                f"These columns cannot be features: {', '.join(leaking_columns)}"
            )
        if len(set(feature_names)) < len(feature_names):
            raise ValueError("A feature is listed more than once")

    @property
    def features(self) -> tuple[str, ...]:
        return self.categorical + self.numeric

    def with_numeric(self, *extra_features: str) -> "FeatureSpec":
        """Return a copy with additional numeric features."""
        return replace(self, numeric=self.numeric + extra_features)

    def select(self, df: DataFrame, numeric_type: str = "double") -> DataFrame:
        """Select the spec's columns with a 0/1 label, a common numeric type and NaN as null."""
        if missing := [
            name for name in (self.label, *self.features) if name not in df.columns
        ]:
            raise ValueError(f"The feature table lacks {', '.join(missing)}")
        return df.select(
            self.row_id,
            *self.keys,
            self.weight,
            col(self.label).cast("tinyint"),
            *self.categorical,
            *(
                nan_to_null(col(name).cast(numeric_type)).alias(name)
                for name in self.numeric
            ),
        )
