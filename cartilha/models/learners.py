"""Candidate classifiers. Each declares its hyperparameters and fits a training set on Spark."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import partial
from typing import ClassVar

import numpy as np
from pyspark.ml import Estimator, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_append, col, posexplode

from cartilha.models.boosting import boost
from cartilha.models.forest import grow_forest
from cartilha.models.gini_trees import ForestSettings
from cartilha.models.histograms import BoostingParams
from cartilha.models.stages import (
    DESIGN,
    PROBABILITY,
    ConstantScore,
    LogisticScore,
    PositiveClassScore,
    ToVector,
)
from cartilha.models.training_set import TrainingSet
from cartilha.operators.reshape import (
    POSITIVES,
    repartition_deterministically,
    split_into_chunks,
    explode_chunks,
    unpivot_class_counts,
    total_class_count,
)
from cartilha.session import run_concurrently, create_local_df

PARALLEL_FITS_SETTING = "spark.cartilha.parallelFits"
DEFAULT_PARALLEL_FITS = 12


class Learner(ABC):
    """Base class for fitting the pipeline stages that map a design vector to a probability."""

    scaled: ClassVar[bool] = False

    @abstractmethod
    def fit(self, training: TrainingSet) -> list[Transformer]: ...


@dataclass(frozen=True)
class MajorityClass(Learner):
    """Baseline that always predicts the majority class, or the negative class on a tie."""

    def fit(self, training: TrainingSet) -> list[Transformer]:
        return [
            ConstantScore(probability=float(training.positives > training.negatives))
        ]


@dataclass(frozen=True)
class Logistic(Learner):
    """Minimises the summed log-loss plus ``penalty / 2`` times the squared coefficients.

    Indicators and context features are strongly collinear, so MLlib's ``LogisticRegression``
    needs hundreds of iterations. MLlib's iteratively reweighted least squares (IRLS) solver needs
    about six and is far more precise, but has no line search. ``LogisticRegression`` is the
    fallback if IRLS fails to converge.
    """

    penalty: float = 1.0
    max_passes: int = 25

    scaled: ClassVar[bool] = True
    # Feature value of each pseudo-observation. At this magnitude and with a label of 0.5, the
    # log-loss is quadratic in the coefficient to about ten digits.
    _LEVER: ClassVar[float] = 1e-5

    def fit(self, training: TrainingSet) -> list[Transformer]:
        training.require_both_classes()
        solver = GeneralizedLinearRegression(
            family="binomial",
            fitIntercept=False,
            weightCol="share",
            maxIter=self.max_passes,
            tol=1e-6,
        )
        train_df = repartition_deterministically(
            self._with_prior(training), training.distinct_designs, [DESIGN]
        )
        # Normalise the weights: with raw counts, a large single-class group gives IRLS a starting
        # point from which it diverges.
        weighted_df = train_df.withColumn("share", col("rows") / training.rows)
        model = solver.fit(ToVector().transform(weighted_df))
        *coefficients, intercept = model.coefficients.tolist()
        scorer = LogisticScore(coefficients=coefficients, intercept=intercept)
        if model.summary.numIterations < self.max_passes or self._is_optimal(
            scorer, training
        ):
            return [scorer]
        return self._fit_by_line_search(training)

    def _is_optimal(self, scorer: LogisticScore, training: TrainingSet) -> bool:
        """Check whether the gradient is zero within tolerance.

        With billions of rows, floating-point error prevents collinear coefficients from
        converging, even after the scores have converged.
        """
        residual = col(PROBABILITY) * total_class_count() - col(POSITIVES)
        exploded_df = scorer.transform(training.designs).select(
            residual.alias("excess"),
            posexplode(array_append(DESIGN, 1.0)).alias("index", "x"),
        )
        loss_grads = (
            exploded_df.groupBy("index").agg(F.sum(col("excess") * col("x"))).collect()
        )
        penalty_grads = self.penalty * np.array([*scorer.learned["coefficients"], 0.0])
        return all(
            abs(grad + penalty_grads[index]) < 1e-9 * training.rows
            for index, grad in loss_grads
        )

    def _with_prior(self, training: TrainingSet) -> DataFrame:
        """Return the aggregated rows plus the L2 penalty as one pseudo-observation per coefficient.

        The solver's built-in penalty is relative to weights that change in every iteration. For
        this formulation, see Greenland, 2007, "Bayesian perspectives for epidemiological
        research. II". The intercept is an explicit last feature, set to 0 in the
        pseudo-observations so that it is not penalised.
        """
        observed_df = training.designs.select(
            array_append(DESIGN, 1.0).alias(DESIGN),
            (col(POSITIVES) / total_class_count()).alias("label"),
            total_class_count().cast("double").alias("rows"),
        )
        prior_designs = self._LEVER * np.eye(len(training.encoding.names) + 1)[:-1]
        prior_rows = [
            (design, 0.5, 4 * self.penalty / self._LEVER**2)
            for design in prior_designs.tolist()
        ]
        schema = f"{DESIGN} array<double>, label double, rows double"
        return observed_df.unionByName(
            create_local_df(observed_df.sparkSession, prior_rows, schema)
        )

    def _fit_by_line_search(self, training: TrainingSet) -> list[Transformer]:
        regression = LogisticRegression(
            regParam=self.penalty / training.rows,
            standardization=False,
            maxIter=2000,
            tol=1e-12,
        )
        return _fit_on_counts(regression, training)


@dataclass(frozen=True)
class RandomForest(Learner):
    """Bagged trees that consider ``sqrt(num_features)`` features at each split."""

    trees: int = 200
    max_depth: int = 16
    min_leaf_rows: int = 20
    row_share: float = 0.5
    seed: int = 42

    def fit(self, training: TrainingSet) -> list[Transformer]:
        training.require_both_classes()
        return [grow_forest(training, ForestSettings(**asdict(self)))]


@dataclass(frozen=True)
class BoostedTrees(Learner):
    """Gradient-boosted trees with log-loss, fitted on aggregated rows weighted by class counts.

    Trees grow level by level, so ``max_leaves`` of 31, 63 or 127 mean a depth of 5, 6 or 7. Each
    tree samples ``column_share`` of the columns and ``row_share`` of the original, unaggregated
    rows. ``l2_penalty`` shrinks the leaf values.
    """

    trees: int = 400
    learning_rate: float = 0.05
    max_leaves: int = 31
    min_leaf_rows: int = 20
    row_share: float = 1.0
    column_share: float = 0.7
    l2_penalty: float = 5.0
    seed: int = 42

    @property
    def depth(self) -> int:
        return (self.max_leaves - 1).bit_length()

    @property
    def settings(self) -> BoostingParams:
        return BoostingParams(*(getattr(self, name) for name in BoostingParams._fields))

    def fit(self, training: TrainingSet) -> list[Transformer]:
        return _fit_boosted([(training, self)])[0]


@dataclass(frozen=True)
class SparkClassifier(Learner):
    """Wrapper for any probabilistic MLlib classifier, fitted on unaggregated training rows."""

    estimator: Estimator

    def __repr__(self) -> str:
        params = {
            param.name: value
            for param, value in self.estimator.extractParamMap().items()
        }
        return f"{type(self.estimator).__name__}({sorted(params.items())})"

    def fit(self, training: TrainingSet) -> list[Transformer]:
        training.require_both_classes()
        # Repartition the chunks before exploding them to avoid shuffling individual rows.
        chunks_df = split_into_chunks(unpivot_class_counts(training.designs), "rows")
        partitioned_df = repartition_deterministically(
            chunks_df, training.rows, chunks_df.columns
        )
        return _fit_mllib(self.estimator, explode_chunks(partitioned_df, "rows"))


def fit_in_parallel(
    fits: Sequence[tuple[TrainingSet, Learner]],
) -> list[list[Transformer]]:
    """Fit several models concurrently. Boosted models share their passes over the data."""
    boosted_indices = [
        i for i, (_, learner) in enumerate(fits) if isinstance(learner, BoostedTrees)
    ]
    groups = ([boosted_indices] if boosted_indices else []) + [
        [i] for i in range(len(fits)) if i not in boosted_indices
    ]

    def fit_group(group: list[int]) -> dict[int, list[Transformer]]:
        group_fits = [fits[i] for i in group]
        fitted = (
            _fit_boosted(group_fits)
            if group is boosted_indices
            else [learner.fit(training) for training, learner in group_fits]
        )
        return dict(zip(group, fitted, strict=True))

    spark = fits[0][0].designs.sparkSession
    parallelism = int(spark.conf.get(PARALLEL_FITS_SETTING, str(DEFAULT_PARALLEL_FITS)))
    results = run_concurrently(
        spark, (partial(fit_group, group) for group in groups), parallelism
    )
    stages_by_index = {i: stages for result in results for i, stages in result.items()}
    return [stages_by_index[i] for i in range(len(fits))]


def _fit_boosted(
    fits: Sequence[tuple[TrainingSet, BoostedTrees]],
) -> list[list[Transformer]]:
    for training, _ in fits:
        training.require_both_classes()
    return [
        [model]
        for model in boost([(training, learner.settings) for training, learner in fits])
    ]


def _fit_on_counts(estimator: Estimator, training: TrainingSet) -> list[Transformer]:
    training.require_both_classes()
    class_counts_df = unpivot_class_counts(training.designs)
    train_df = repartition_deterministically(
        class_counts_df, 2 * training.distinct_designs, [DESIGN]
    )
    return _fit_mllib(estimator.setWeightCol("rows"), train_df)


def _fit_mllib(estimator: Estimator, train_df: DataFrame) -> list[Transformer]:
    model = estimator.fit(ToVector().transform(train_df))
    return [ToVector(), model, PositiveClassScore()]
