"""Encoded and aggregated training data for learners."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_xor, concat_ws, count

from cartilha.functions.hashing import fingerprint
from cartilha.functions.numbers import total
from cartilha.models.encoding import Encoding
from cartilha.models.stages import DESIGN
from cartilha.operators.reshape import (
    NEGATIVES,
    POSITIVES,
    aggregate_class_counts,
    total_class_count,
)
from cartilha.session import checkpoint
from cartilha.spec import FeatureSpec


@dataclass(frozen=True)
class TrainingSet:
    """Checkpointed class counts per design vector, with an encoding fitted on these rows only."""

    encoding: Encoding
    designs: DataFrame
    distinct_designs: int
    positives: int
    negatives: int
    digest: str

    @classmethod
    def prepare(cls, df: DataFrame, spec: FeatureSpec, scaled: bool) -> "TrainingSet":
        """Build a training set from labelled feature rows or pre-aggregated class counts."""
        # Medians and categories do not depend on the aggregation grain, so skip the shuffle.
        if POSITIVES in df.columns and not scaled:
            counts_df = checkpoint(df.select(*spec.features, POSITIVES, NEGATIVES))
        else:
            counts_df = checkpoint(
                aggregate_class_counts(df, spec.features, spec.label)
            )
        encoding = Encoding.learn(
            counts_df, spec.numeric, spec.categorical, scaled, total_class_count()
        )
        # Merge duplicates created by imputation before encoding, as grouping by an array is slow.
        imputed_df = counts_df.withColumns(
            {name: encoding.filled(name) for name in encoding.medians}
        )
        encoded_df = encoding.encode(
            aggregate_class_counts(imputed_df, encoding.features, spec.label), DESIGN
        )
        designs_df = checkpoint(
            encoded_df.select(DESIGN, POSITIVES, NEGATIVES).dropna(subset=POSITIVES)
        )
        summary_df = designs_df.agg(
            count("*"), total(POSITIVES), total(NEGATIVES), content_digest()
        )
        return cls(encoding, designs_df, *summary_df.first())

    @property
    def rows(self) -> int:
        return self.positives + self.negatives

    @property
    def identity(self) -> tuple[Encoding, str]:
        """Key shared by training sets on which a learner fits the same classifier."""
        return self.encoding, self.digest

    def require_both_classes(self) -> None:
        if not (self.positives and self.negatives):
            raise ValueError(
                f"Training needs both classes, but has {self.positives} positive"
                f" and {self.negatives} negative rows"
            )


def content_digest() -> Column:
    """Aggregate design vectors and their class counts into an order-independent hash string."""
    return concat_ws(":", *map(bit_xor, fingerprint([DESIGN, POSITIVES, NEGATIVES])))
