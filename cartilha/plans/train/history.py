"""Measure the gain from adding the previous year's published results as lagged features.

The main model cannot use them because it is trained on the assessment's first year. They are
available from the second year on, so their effect is measured within that year.
"""

from pyspark.sql import DataFrame, SparkSession

from cartilha.domain import LABEL, LITERACY_SPEC, MUNICIPALITY, SEED, TEST_YEAR
from cartilha.models.learners import Learner
from cartilha.models.selection import Candidate, cross_validate
from cartilha.operators.folds import FOLD
from cartilha.operators.joins import Lookup, filter_groups
from cartilha.operators.reshape import aggregate_class_counts
from cartilha.operators.sampling import draw_groups
from cartilha.plans.assemble.features import in_year, get_or_build_features
from cartilha.plans.assemble.published import (
    HISTORY_FEATURES,
    history_coverage,
    published_history,
)
from cartilha.plans.prepare.splits import FOLDS, balanced_municipalities
from cartilha.plans.train.scores import CHOSEN_MODEL
from cartilha.registry import job
from cartilha.session import checkpoint, create_local_df
from cartilha.sources.tables import Sources
from cartilha.sources.workspace import Workspace

SPEC_WITH_HISTORY = LITERACY_SPEC.with_numeric(*HISTORY_FEATURES)


class CoverageError(ValueError):
    """Raised when too few pupils have history features for a meaningful model comparison."""


def load_history_with_coverage(
    sources: Sources, pupils: DataFrame
) -> tuple[DataFrame, float]:
    """Return the previous year's results and their pupil coverage, raising if it is too low."""
    history = checkpoint(published_history(sources).drop("rede"))
    check = history_coverage(pupils, history).first()
    if not check.passed:
        raise CoverageError(
            f"History coverage is too low: {check.covered_rows} of {check.pupil_rows} pupils"
        )
    return history, check.coverage


@job
def history_gain_experiment(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    learner: Learner = CHOSEN_MODEL,
    sample_rows: int | None = None,
) -> DataFrame:
    """Measure the AUC gain from the previous year's municipal results on paired folds.

    Uses all rows by default. If ``sample_rows`` is set, samples whole municipalities totalling
    roughly that many rows. Coverage is always computed before sampling.
    """
    sources = Sources(spark, source)
    pupils = in_year(
        get_or_build_features(sources, Workspace(spark, output_dir)), TEST_YEAR
    )
    history, coverage = load_history_with_coverage(sources, pupils)
    if sample_rows is not None:
        sampled_groups = draw_groups(pupils, MUNICIPALITY, sample_rows, SEED).filter(
            "selected"
        )
        pupils = filter_groups(pupils, sampled_groups, MUNICIPALITY)

    folds = balanced_municipalities(pupils).select(MUNICIPALITY, FOLD)
    fold_history_lookup = Lookup(
        folds.join(history, MUNICIPALITY, "left"), [MUNICIPALITY]
    )
    class_counts = fold_history_lookup.attach(
        aggregate_class_counts(pupils, [MUNICIPALITY, *LITERACY_SPEC.features], LABEL)
    )
    candidates = [
        Candidate(learner, LITERACY_SPEC),
        Candidate(learner, SPEC_WITH_HISTORY),
    ]
    baseline_auc, history_auc = cross_validate(class_counts, candidates, FOLDS)

    cv_results = (baseline_auc, history_auc, history_auc.minus(baseline_auc))
    metrics = {
        str(fold): [result.values[fold] for result in cv_results]
        for fold in range(FOLDS)
    }
    metrics["mean"] = [result.mean for result in cv_results]
    metrics["std"] = [result.std for result in cv_results]
    return create_local_df(
        spark,
        [(name, *values, coverage) for name, values in metrics.items()],
        "fold string, auc_without double, auc_with double, gain double, coverage double",
    )
