"""Custom ``PipelineModel`` stages that MLlib does not provide. All can be saved with the model."""

import numpy as np
from pyspark.ml import Transformer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql.functions import aggregate, col, exp, lit, zip_with

from cartilha.functions.matrices import map_matrix, register_pickle_by_value
from cartilha.models import trees
from cartilha.models.encoding import Encoding
from cartilha.models.gini_trees import mean_share
from cartilha.models.histograms import CandidateSplits

DESIGN = "_design"
PROBABILITY = "_probability"


class Stage(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Base class for pipeline stages whose fitted state is JSON-serialisable."""

    state = Param(Params._dummy(), "state", "what the step has learned")

    def __init__(self, **state):
        super().__init__()
        self._set(state=state)

    @property
    def learned(self) -> dict:
        return self.getOrDefault(self.state)


class FeatureEncoder(Stage):
    """Encodes raw features as the design vector."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return Encoding(**self.learned).encode(dataset, DESIGN)


class ToVector(Stage):
    """Converts the design array to the ``features`` vector column that MLlib expects."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn("features", array_to_vector(col(DESIGN)))


class PositiveClassScore(Stage):
    """Extracts the positive-class probability from an MLlib classifier's output."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(PROBABILITY, vector_to_array(col("probability"))[1])


class ConstantScore(Stage):
    """Assigns the same probability to every row."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(PROBABILITY, lit(self.learned["probability"]))


class LogisticScore(Stage):
    """Applies the logistic function to a weighted sum of the design vector."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        terms = zip_with(
            DESIGN, lit(self.learned["coefficients"]), lambda x, coef: x * coef
        )
        log_odds = aggregate(
            terms, lit(self.learned["intercept"]), lambda acc, x: acc + x
        )
        return dataset.withColumn(PROBABILITY, 1 / (1 + exp(-log_odds)))


class ForestScore(Stage):
    """Scores each row with the positive rate of its leaf, averaged across trees."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        register_pickle_by_value(CandidateSplits)
        state = self.learned
        splits = CandidateSplits(
            np.array(state["columns"], np.intp), np.array(state["thresholds"])
        )
        probability = map_matrix(DESIGN, mean_share, (splits, state["trees"]))[0]
        return dataset.withColumn(PROBABILITY, probability)


class BoostedScore(Stage):
    """Applies the logistic function to the summed tree outputs."""

    @property
    def ensemble(self) -> trees.Ensemble:
        arrays = {name: np.array(value) for name, value in self.learned.items()}
        return trees.Ensemble(**arrays | {"intercept": self.learned["intercept"]})

    def _transform(self, dataset: DataFrame) -> DataFrame:
        log_odds = map_matrix(DESIGN, trees.log_odds, self.ensemble)[0]
        return dataset.withColumn(PROBABILITY, 1 / (1 + exp(-log_odds)))
