"""A fitted model together with its preprocessing."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from cartilha.models.encoding import Encoding
from cartilha.models.learners import Learner, fit_in_parallel
from cartilha.models.stages import PROBABILITY, BoostedScore, FeatureEncoder
from cartilha.models.training_set import TrainingSet
from cartilha.models.trees import Ensemble
from cartilha.sources import files
from cartilha.spec import FeatureSpec

# Written last, so it also serves as the success marker for a save.
_COLUMNS_DOCUMENT = "columns.json"


@dataclass(frozen=True)
class Classifier:
    """Wrapper around a standard ``PipelineModel`` that maps raw features to a probability."""

    model: PipelineModel

    @classmethod
    def fit(cls, df: DataFrame, spec: FeatureSpec, learner: Learner) -> "Classifier":
        """Fit preprocessing and model using only ``df``: feature rows or aggregated class counts."""
        return cls.fit_all([(TrainingSet.prepare(df, spec, learner.scaled), learner)])[
            0
        ]

    @classmethod
    def fit_all(
        cls, fit_specs: Sequence[tuple[TrainingSet, Learner]]
    ) -> list["Classifier"]:
        """Fit one classifier per (training set, learner) pair, in parallel."""
        return [
            cls(
                PipelineModel(
                    [FeatureEncoder(**asdict(training_set.encoding)), *stages]
                )
            )
            for (training_set, _), stages in zip(
                fit_specs, fit_in_parallel(fit_specs), strict=True
            )
        ]

    @classmethod
    def load(cls, path: str) -> "Classifier":
        return cls(PipelineModel.load(path))

    @staticmethod
    def is_saved(spark: SparkSession, path: str) -> bool:
        """Return whether ``path`` contains a completely saved model."""
        return files.exists(spark, f"{path}/{_COLUMNS_DOCUMENT}")

    def save(self, path: str) -> None:
        """Save preprocessing and model as one pipeline, overwriting any previously saved model."""
        writer = self.model.write().overwrite()
        files.check_safe_to_overwrite(
            writer.sparkSession, path, markers=["metadata", "stages"]
        )
        writer.save(path)
        columns = {"features": self.features, "design": self.encoding.names}
        files.write_json(writer.sparkSession, f"{path}/{_COLUMNS_DOCUMENT}", columns)

    @property
    def encoding(self) -> Encoding:
        return Encoding(**self.model.stages[0].learned)

    @property
    def features(self) -> list[str]:
        """The raw input columns required for scoring."""
        return self.encoding.features

    @property
    def ensemble(self) -> Ensemble:
        """The tree ensemble of a boosted model, used to explain predictions."""
        if not isinstance(self.model.stages[-1], BoostedScore):
            raise TypeError("Only boosted trees can be explained")
        return self.model.stages[-1].ensemble

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the positive-class probability. Pass aggregated rows to avoid rescoring duplicates."""
        return _score_rows(self.model, df, output_col)

    def score_designs(self, encoded_df: DataFrame, output_col: str) -> DataFrame:
        """Add the positive-class probability to rows that already have a design vector."""
        return _score_rows(PipelineModel(self.model.stages[1:]), encoded_df, output_col)


def _score_rows(model: PipelineModel, df: DataFrame, output_col: str) -> DataFrame:
    scored_df = model.transform(df)
    return scored_df.select(*df.columns, scored_df[PROBABILITY].alias(output_col))
