"""Tests for clustering against brute-force references, and for exported decision reports."""

import numpy as np
import pytest

from cartilha.operators.silhouette import required_sample_size, add_silhouette_scores
from cartilha.plans.act import segments
from cartilha.plans.act.risk import municipal_risk_ranking
from cartilha.session import create_local_df
from tests import brute_force
from tests.made_up import MUNICIPALITY_IDS, generate_edge_case_tables
from tests.support import assert_same_rows, read_report, write_tables

POINTS_SCHEMA = "k bigint, point array<double>, g string"


@pytest.mark.parametrize(
    ("values", "groups", "expected"),
    [
        ([0, 1, 4, 6], "aabb", [4 / 5, 3 / 4, 3 / 7, 7 / 11]),
        ([0, 1, 9], "aab", [8 / 9, 7 / 8, 0.0]),
        ([2, 2, 2, 2], "aabb", [0.0] * 4),
        ([0, 1], "aa", [None] * 2),
    ],
    ids=["two pairs", "lone point", "one place", "one group"],
)
def test_silhouette_matches_hand_computed_values(spark, values, groups, expected):
    rows = [(k, [float(value)], groups[k]) for k, value in enumerate(values)]
    scored_df = add_silhouette_scores(
        create_local_df(spark, rows, POINTS_SCHEMA), "k", "point", "g", seed=1
    )
    assert_same_rows(scored_df.select("k", "silhouette"), list(enumerate(expected)))


def test_sampled_silhouette_is_close_to_exact(spark):
    rng = np.random.default_rng(5)
    groups = rng.choice(3, 6_000, p=[0.6, 0.39, 0.01])
    points = rng.standard_t(4, (6_000, 9)) + groups[:, None]
    rows = zip(range(6_000), points.tolist(), map(str, groups), strict=True)
    scored_df = add_silhouette_scores(
        create_local_df(spark, rows, POINTS_SCHEMA),
        "k",
        "point",
        "g",
        1,
        panel_points=1_500,
    )
    estimate = scored_df.toPandas().silhouette.mean()
    assert estimate == pytest.approx(
        brute_force.silhouette_scores(points, groups).mean(), abs=0.02
    )


def test_silhouette_stays_within_error_bound_with_extreme_outliers(spark):
    rng = np.random.default_rng(6)
    groups = rng.choice(2, 20_000, p=[0.8, 0.2])
    points = rng.normal(size=(20_000, 3)) + groups[:, None]
    points[:20] *= 5_000
    rows = zip(range(20_000), points.tolist(), map(str, groups), strict=True)
    points_df = create_local_df(spark, rows, POINTS_SCHEMA).checkpoint()
    exact = brute_force.silhouette_scores(points, groups, among=slice(0, None, 20))

    for seed, sample_size in enumerate([required_sample_size(0.03)] * 3 + [1_000]):
        scored_pdf = (
            add_silhouette_scores(points_df, "k", "point", "g", seed, sample_size)
            .where("k % 20 = 0")
            .toPandas()
        )
        errors = scored_pdf.sort_values("k").silhouette - exact
        assert errors.groupby(scored_pdf.g).mean().abs().max() < 0.02


@pytest.mark.parametrize("source", ["sample_source", "awkward_source"])
def test_region_silhouette_equals_brute_force(request, spark, source):
    source = request.getfixturevalue(source)
    profiles, points = brute_force.standardised_profiles(source)
    with_region = profiles[profiles.regiao.notna()]
    scored_pdf = with_region.assign(
        s=brute_force.silhouette_scores(
            points.loc[with_region.index], with_region.regiao
        )
    )
    groups = [*scored_pdf.groupby("regiao"), ("all", scored_pdf)]
    expected = [
        (name, len(members), float(members.s.mean())) for name, members in groups
    ]
    assert_same_rows(segments.region_silhouette(spark, source), expected)


def test_segments_are_converged_kmeans_clusters_for_best_k(spark, sample_source):
    profiles, points = brute_force.standardised_profiles(sample_source)
    candidates = (
        segments.segment_count_selection(spark, sample_source).toPandas().set_index("k")
    )
    assignments = segments.municipal_segments(spark, sample_source).toPandas()
    assignments = assignments.set_index("id_municipio").loc[profiles.index]

    assert list(candidates.index) == [3, 4, 5, 6]
    for k, candidate in candidates.iterrows():
        assert candidate.inertia <= 1.05 * brute_force.min_kmeans_inertia(points, k)
    (k,) = candidates.index[candidates.chosen]
    assert k == candidates.silhouette.idxmax()

    centroids = points.groupby(assignments.cluster_ord).mean()
    distances = np.linalg.norm(
        points.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(centroids.index) == list(range(k))
    assert list(distances.argmin(axis=1)) == list(assignments.cluster_ord)
    assert distances.min(axis=1) == pytest.approx(assignments.distance.to_numpy())
    assert assignments.groupby("cluster_ord").taxa_2024.mean().is_monotonic_increasing
    assert candidates.inertia[k] == pytest.approx((assignments.distance**2).sum())
    exact = brute_force.silhouette_scores(points, assignments.cluster_ord).mean()
    assert candidates.silhouette[k] == pytest.approx(exact)


@pytest.mark.parametrize(("places", "families"), [(0, 0), (3, 0), (4, 3)])
def test_clustering_requires_four_distinct_municipalities(
    spark, tmp_path, places, families
):
    tables = generate_edge_case_tables()
    pupils = [
        row
        for row in tables["pupils"]
        if row["id_municipio"] in MUNICIPALITY_IDS[:places]
    ]
    source = write_tables(tmp_path, tables | {"pupils": pupils})
    assert segments.segment_profiles(spark, source).count() == families


def test_ranking_csv_preserves_order_and_names(
    spark, many_partitions, awkward_source, tmp_path
):
    ranking = (
        municipal_risk_ranking(spark, awkward_source, tmp_path)
        .orderBy("position")
        .collect()
    )
    csv_rows = read_report(tmp_path / "risk_ranking")
    written = [(int(csv_row["position"]), csv_row["nome"]) for csv_row in csv_rows]
    assert written == [(row.position, row.nome or "") for row in ranking]
