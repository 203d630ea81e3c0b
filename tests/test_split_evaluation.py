"""Test that metrics are computed from peer group aggregates without rescanning pupil rows."""

from cartilha.domain import SCORE
from cartilha.models.learners import BoostedTrees
from cartilha.operators.joins import Lookup
from cartilha.operators.metrics import METRICS, metric_panel
from cartilha.plans.train import scores
from tests.support import get_physical_plan


def test_pupil_counts_and_weights_are_aggregated_in_one_scan(
    spark, awkward_source, monkeypatch
):
    original_attach, plans = Lookup.attach, []

    def attach_spy(lookup, df, *args):
        if SCORE in lookup.table.columns:
            plans.append(get_physical_plan(df))
        return original_attach(lookup, df, *args)

    monkeypatch.setattr(Lookup, "attach", attach_spy)
    metrics_df = scores.out_of_time_evaluation(
        spark, awkward_source, BoostedTrees(trees=1)
    )
    assert metrics_df.count() == len(METRICS)
    assert len(plans) == 1 and "FileScan" not in plans[0]
