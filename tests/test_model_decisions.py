"""Tests for evaluations, rankings and forecasts based on models trained by the library."""

import threading

import numpy as np
import pytest

from cartilha.domain import SCORE
from cartilha.models.isotonic import apply_isotonic, fit_isotonic
from cartilha.models.learners import BoostedTrees
from cartilha.plans.evaluate import own_models
from cartilha.plans.evaluate.recalibration import isotonic_score_calibration
from cartilha.session import create_local_df
from tests import brute_force
from tests.made_up import generate_edge_case_tables
from tests.support import assert_same_rows

SMALL_BOOSTED_TREES = BoostedTrees(trees=3, max_leaves=4)


@pytest.fixture(scope="module")
def output(tmp_path_factory):
    return tmp_path_factory.mktemp("published")


def test_state_performance_baseline_excludes_state_and_region_features(
    spark, awkward_source
):
    features = brute_force.feature_table(awkward_source)
    design_matrix = brute_force.design(features, scaled=True).filter(
        regex="^(?!regiao_|sigla_uf_)"
    )
    features[SCORE] = brute_force.fit_predict_logistic(
        design_matrix, features.alfabetizado, (features.ano == 2023).to_numpy()
    )
    expected = []
    for state, pupils in features.query("ano == 2024").groupby("sigla_uf"):
        rates = [
            float((pupils[name] * pupils.peso_aluno).sum() / pupils.peso_aluno.sum())
            for name in ("alfabetizado", SCORE)
        ]
        expected.append((state, len(pupils), *rates, rates[0] / rates[1]))
    ranked = [
        (*row, rank)
        for rank, row in enumerate(sorted(expected, key=lambda row: -row[-1]), 1)
    ]
    assert_same_rows(
        own_models.state_performance_vs_expected(spark, awkward_source),
        ranked,
        tolerance=1e-7,
    )


def test_isotonic_mapping_matches_max_min_formula(
    spark, configure, awkward_source, tmp_path
):
    configure("spark.sql.shuffle.partitions", "33")
    calibrated_pdf = isotonic_score_calibration(
        spark, awkward_source, tmp_path
    ).toPandas()
    counts = calibrated_pdf.groupby(SCORE).alfabetizado.agg(["sum", "size"])
    cum_positives, cum_rows = (np.append(0, counts[name].cumsum()) for name in counts)
    with np.errstate(invalid="ignore"):
        interval_means = (cum_positives - cum_positives[:, None]) / (
            cum_rows - cum_rows[:, None]
        )
    expected = {
        score: interval_means[: i + 1, i + 1 :].min(axis=1).max()
        for i, score in enumerate(counts.index)
    }

    assert len(calibrated_pdf) == len(generate_edge_case_tables()["scored_pupils"])
    assert calibrated_pdf.prob_calibrada.equals(calibrated_pdf[SCORE].map(expected))
    assert calibrated_pdf.risco.equals(1 - calibrated_pdf.prob_calibrada)
    assert spark.read.parquet(str(tmp_path / "calibration_mapping")).count() == len(
        set(expected.values())
    )


def test_isotonic_calibration_handles_unseen_scores_and_empty_input(
    spark, empty_source
):
    train_df = create_local_df(
        spark, [(0.2, True), (0.4, False), (0.6, True)], "p double, y boolean"
    )
    new_scores_df = create_local_df(spark, [(0.0,), (0.5,), (0.6,), (1.0,)], "p double")
    assert_same_rows(
        apply_isotonic(new_scores_df, fit_isotonic(train_df, "y", "p"), "p", "q"),
        [(0.0, 0.5), (0.5, 0.5), (0.6, 1.0), (1.0, 1.0)],
    )
    assert_same_rows(isotonic_score_calibration(spark, empty_source), [])
