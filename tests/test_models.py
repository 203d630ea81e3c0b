"""Test preprocessing and learners against brute-force references, and label leakage checks."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.sql.functions import array, col, format_string

from cartilha.domain import LITERACY_SPEC
from cartilha.models.classifier import Classifier
from cartilha.models.encoding import Encoding
from cartilha.models.learners import (
    BoostedTrees,
    Logistic,
    MajorityClass,
    RandomForest,
    SparkClassifier,
)
from cartilha.operators.reshape import NEGATIVES, POSITIVES, aggregate_class_counts
from cartilha.plans.prepare.encodings import (
    design_matrix,
    median_imputation,
    one_hot_encoding,
    standard_scaling,
)
from cartilha.session import create_local_df
from cartilha.sources.workspace import Workspace
from cartilha.spec import FeatureSpec
from tests import brute_force
from tests.support import assert_same_rows, collect_sorted_rows, stated, write_tables

SPEC = FeatureSpec("id", label="y", weight="w", categorical=("kind",), numeric=("x",))
LEARNERS = [
    Logistic(),
    RandomForest(trees=5, max_depth=3),
    BoostedTrees(trees=3, max_leaves=4),
    BoostedTrees(trees=3, max_leaves=4, row_share=0.85),
]


@pytest.fixture
def rows(spark):
    """Sample data where ``x`` predicts the label and has missing values; ``kind`` is noise."""
    return spark.range(2_000).selectExpr(
        "id",
        "CASE id % 41 WHEN 0 THEN NULL WHEN 1 THEN double('NaN') ELSE id % 20 END AS x",
        "get(array('b', 'a'), int(id % 3)) AS kind",
        "id * 7 % 23 < id % 20 AS y",
    )


@pytest.mark.parametrize(
    "column",
    ["id_aluno", "id_escola", "ano", "peso_aluno", "alfabetizado", "Proficiencia"],
)
def test_feature_spec_rejects_leakage_columns(column):
    with pytest.raises(ValueError, match="cannot be features"):
        LITERACY_SPEC.with_numeric(column)


def test_select_raises_on_missing_feature(rows):
    with pytest.raises(ValueError, match="lacks x"):
        SPEC.select(rows.drop("x"))


def test_encoding_imputes_scales_and_ignores_unseen_categories(spark):
    schema = "x double, absent double, kind string"
    train_rows = [
        (1.0, None, "b"),
        (2.0, None, "a"),
        (3.0, None, None),
        (4.0, None, "a"),
    ]
    encoding = Encoding.learn(
        create_local_df(spark, train_rows, schema), ["x", "absent"], ["kind"], True
    )
    test_df = create_local_df(
        spark, [(None, 1.0, "b"), (5.0, None, "z"), (2.5, None, None)], schema
    )

    assert encoding.names == ["x", "kind_a", "kind_b", "kind_None"]
    assert_same_rows(
        encoding.encode(test_df, "v").select("kind", "v"),
        [("b", [0.0, 0, 1, 0]), ("z", [5**0.5, 0, 0, 0]), (None, [0.0, 0, 0, 1])],
    )


def test_encoding_allows_high_cardinality_unless_max_indicators_is_exceeded(spark):
    ids_df = spark.range(2_100).select(format_string("%04d", "id").alias("id"))
    encoded = (
        Encoding.learn(ids_df, categorical=["id"])
        .encode(ids_df, "v")
        .toPandas()
        .sort_values("id")
    )
    assert (np.stack(encoded.v) == np.eye(2_100)).all()
    with pytest.raises(ValueError, match="values between them"):
        Encoding.learn(ids_df, categorical=["id"], max_indicators=2_000)


def test_one_hot_encoding_handles_thousands_of_school_networks(spark, tmp_path):
    base_pupil = {"presenca": "Presente", "id_municipio": "3500001"}
    pupils = [
        base_pupil
        | {"id_aluno": n, "ano": 2023 + (n >= 2_100), "rede": f"r{n % 2_150}"}
        for n in range(2_300)
    ]
    source = write_tables(tmp_path / "input", {"pupils": pupils})
    assert_same_rows(
        one_hot_encoding(spark, source, tmp_path), stated("one_hot_encoding", source)
    )
    indicators = (
        spark.read.parquet(str(tmp_path / "indicator_names")).orderBy("index").collect()
    )
    assert [row.name for row in indicators[-3:]] == [
        "rede_r999",
        "regiao_Sudeste",
        "sigla_uf_None",
    ]


def test_design_matrix_matches_brute_force(spark, awkward_source, tmp_path):
    features = brute_force.feature_table(awkward_source).query("ano in (2023, 2024)")
    expected = brute_force.design(features, scaled=True)
    passthrough_columns = (
        features[name].tolist() for name in ("id_aluno", "ano", "alfabetizado")
    )

    assert_same_rows(
        design_matrix(spark, awkward_source, tmp_path),
        list(zip(*passthrough_columns, expected.to_numpy().tolist(), strict=True)),
    )
    assert Workspace(spark, tmp_path).read_json("design_names")["names"] == list(
        expected.columns
    )


@pytest.mark.parametrize(
    ("job", "artifact", "scaled"),
    [
        (median_imputation, "imputed_features", False),
        (standard_scaling, "scaled_features", True),
    ],
)
def test_numeric_outputs_match_brute_force(
    spark, awkward_source, tmp_path, job, artifact, scaled
):
    features = brute_force.feature_table(awkward_source).query("ano in (2023, 2024)")
    expected = brute_force.design(features, scaled).filter(LITERACY_SPEC.numeric)
    job(spark, awkward_source, tmp_path)
    output_df = spark.read.parquet(str(tmp_path / artifact))

    assert "pct_internet_alunos" not in output_df.columns
    assert_same_rows(
        output_df.select("id_aluno", array(*expected.columns)),
        list(
            zip(features.id_aluno.tolist(), expected.to_numpy().tolist(), strict=True)
        ),
    )


@pytest.mark.parametrize(
    ("learner", "error"),
    [(Logistic(), 1e-7), (Logistic(max_passes=1), 1e-5)],
    ids=["least squares", "line search"],
)
def test_logistic_regression_converges_on_separable_data(spark, learner, error):
    df = spark.range(3_000).selectExpr(
        "id", "id DIV 10 AS x", "'a' AS kind", "id >= 900 AS y"
    )
    scored = Classifier.fit(df, SPEC, learner).score(df, "p").toPandas()
    matrix = np.column_stack(
        [(scored.x - scored.x.mean()) / scored.x.std(ddof=0), np.ones(3_000)]
    )
    expected = brute_force.fit_predict_logistic(matrix, scored.y, slice(None))
    assert scored.p.to_numpy() == pytest.approx(expected, abs=error)


def test_logistic_regression_fits_trillion_rows_without_line_search(rows, monkeypatch):
    monkeypatch.delattr(Logistic, "_fit_by_line_search")
    counts_df = aggregate_class_counts(rows, SPEC.features, "y")
    scaled_df = counts_df.withColumns(
        {name: col(name) * 500_000_000 for name in (POSITIVES, NEGATIVES)}
    )
    scored = Classifier.fit(scaled_df, SPEC, Logistic()).score(rows, "p").toPandas()
    by_kind = scored.groupby("kind", dropna=False)
    assert list(by_kind.p.mean()) == pytest.approx(list(by_kind.y.mean()), abs=1e-9)


@pytest.mark.parametrize(
    "learner", LEARNERS, ids=lambda learner: type(learner).__name__
)
def test_model_is_predictive_and_reproducible_after_save_and_load(
    spark, rows, tmp_path, learner
):
    train_df = rows.where("id < 1400")
    test_df = rows.where("id >= 1400").fillna({"kind": "new"})
    classifier = Classifier.fit(train_df, SPEC, learner)
    scored_df = classifier.score(test_df, "p").select("id", "y", "p")
    _, labels, scores = zip(*collect_sorted_rows(scored_df), strict=True)
    assert brute_force.roc_auc(labels, scores) > 0.72

    path = str(tmp_path / "model")
    Classifier.fit(train_df, SPEC, MajorityClass()).save(path)
    Classifier.fit(train_df.repartition(5), SPEC, learner).save(path)
    rescored_df = Classifier.load(path).score(test_df, "p").select("id", "y", "p")
    assert_same_rows(rescored_df, scored_df, tolerance=1e-10)


@pytest.mark.parametrize(
    "learner", LEARNERS, ids=lambda learner: type(learner).__name__
)
@pytest.mark.parametrize("kept", ["y", "false"])
def test_training_requires_both_classes(rows, learner, kept):
    with pytest.raises(ValueError, match="both classes"):
        Classifier.fit(rows.where(kept), SPEC, learner)


def test_save_does_not_overwrite_non_model_directory(rows, tmp_path):
    (tmp_path / "thesis.txt").write_text("kept")
    with pytest.raises(FileExistsError):
        Classifier.fit(rows, SPEC, MajorityClass()).save(str(tmp_path))
    assert (tmp_path / "thesis.txt").read_text() == "kept"


def test_spark_classifier_wraps_mllib_estimator(rows):
    learner = SparkClassifier(DecisionTreeClassifier(maxDepth=2))
    scored = Classifier.fit(rows, SPEC, learner).score(rows, "p").toPandas()
    assert brute_force.roc_auc(scored.y, scored.p) > 0.68


def test_majority_class_predicts_negative_on_tie(rows):
    balanced_df = rows.withColumn("y", col("id") % 2 == 0)
    scored_df = Classifier.fit(balanced_df, SPEC, MajorityClass()).score(
        balanced_df, "p"
    )
    assert_same_rows(scored_df.select("p").distinct(), [(0.0,)])


@pytest.mark.parametrize(("minimum", "leaves"), [(20, 2), (21, 1), (60, 1)])
def test_min_leaf_rows_counts_rows_before_aggregation(spark, minimum, leaves):
    df = spark.range(100).selectExpr(
        "id", "int(id < 20) AS x", "'a' AS kind", "id < 30 AS y"
    )
    learner = BoostedTrees(trees=2, min_leaf_rows=minimum, column_share=1)
    leaves_by_tree = Classifier.fit(df, SPEC, learner).ensemble.leaves()
    assert len(leaves_by_tree[0]) == leaves


def test_row_share_samples_individual_rows_not_whole_classes(spark):
    df = spark.range(6_000).selectExpr(
        "id", "id DIV 2000 AS x", "'a' AS kind", "id % 5 < 3 AS y"
    )
    learner = BoostedTrees(trees=3, row_share=0.5, column_share=1)
    scored = Classifier.fit(df, SPEC, learner).score(df, "p").toPandas()
    assert scored.p.between(0.55, 0.65).all()
