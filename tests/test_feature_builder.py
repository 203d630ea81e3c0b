"""Tests that feature building avoids extra passes when lookups are too large to broadcast."""

from cartilha.operators import joins
from cartilha.plans.assemble.features import SCHOOL_YEAR_KEYS, FeatureBuilder
from cartilha.sources.tables import Sources
from tests.support import assert_same_rows, get_physical_plan, stated


def test_school_sizes_are_not_joined_just_to_count_rows(
    spark, awkward_source, configure, monkeypatch
):
    configure(joins.BROADCAST_SETTING, "0")
    count_by_key, counted_keys = joins._demand, []

    def spy_count_by_key(df, keys):
        counted_keys.append(tuple(keys))
        return count_by_key(df, keys)

    monkeypatch.setattr(joins, "_demand", spy_count_by_key)
    features_df = FeatureBuilder(Sources(spark, awkward_source)).table()
    assert counted_keys == [SCHOOL_YEAR_KEYS]
    assert_same_rows(features_df, stated("build_feature_table", awkward_source))


def test_reading_aggregates_does_not_recompute_joins(spark, awkward_source, configure):
    sources = Sources(spark, awkward_source)
    expected_df = FeatureBuilder(sources).features().tallies
    configure(joins.BROADCAST_SETTING, "0")
    aggregated_df = FeatureBuilder(sources).features().tallies
    assert "Exchange" not in get_physical_plan(aggregated_df)
    assert_same_rows(aggregated_df, expected_df)
