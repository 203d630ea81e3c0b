"""Test schema validation on read, artifact writes, shared storage and the CLI."""

import threading
import time
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, xxhash64

from cartilha import cli
from cartilha.plans.assemble.exports import export_analysis_tables
from cartilha.plans.assemble.features import build_feature_table, get_or_build_features
from cartilha.plans.evaluate.report import score_evaluation_report
from cartilha.plans.explore.rates import municipal_rate_change
from cartilha.registry import discover_jobs
from cartilha.session import run_concurrently, get_shared_dir
from cartilha.sources.files import CommitLog
from cartilha.sources.tables import SchemaError, Sources
from cartilha.sources.workspace import (
    SourceMismatchError,
    Workspace,
    publish_to_catalog,
)
from cartilha.streaming.scores import stream_daily_score_monitor
from tests.support import assert_same_rows, get_physical_plan, stated


@pytest.mark.parametrize(
    ("change", "complaint"),
    [
        (lambda df: df.drop("pib"), "pib should be bigint but is missing"),
        (
            lambda df: df.withColumn("pib", lit("1")),
            "pib should be bigint but is string",
        ),
        (lambda df: df.withColumn("ano", lit(2023)), "ano should be bigint but is int"),
    ],
)
def test_schema_drift_is_rejected(spark, small_source, tmp_path, change, complaint):
    change(Sources(spark, small_source)["gdp"]).write.parquet(
        str(tmp_path / "gdp.parquet")
    )
    with pytest.raises(SchemaError, match=complaint):
        Sources(spark, tmp_path)["gdp"]


def test_reads_partitioned_table_with_extra_columns(spark, small_source, tmp_path):
    gdp_df = Sources(spark, small_source)["gdp"]
    extended_df = gdp_df.withColumn("note", lit("x"))
    extended_df.write.partitionBy("ano").parquet(str(tmp_path / "gdp.parquet"))
    assert_same_rows(Sources(spark, tmp_path)["gdp"], gdp_df)


def test_publishes_and_reads_catalog_tables(spark, small_source):
    spark.sql("CREATE DATABASE inputs")
    scores_df = Sources(spark, small_source)["scored_pupils"]
    assert publish_to_catalog(scores_df.limit(1), "inputs.scored_pupils") == 1
    assert publish_to_catalog(scores_df, "inputs.scored_pupils") == scores_df.count()
    assert_same_rows(
        stream_daily_score_monitor(spark, "catalog:inputs"),
        stated("stream_daily_score_monitor", small_source),
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(
    spark, configure, small_source
):
    configure("spark.sql.maxMetadataStringLength", "1000")
    plan = get_physical_plan(municipal_rate_change(spark, small_source))
    assert "EqualTo(presenca,Presente)" in plan
    assert "proficiencia" not in plan and "id_escola" not in plan


def test_year_filter_prunes_feature_table_partitions(spark, small_source, tmp_path):
    features_df = get_or_build_features(
        Sources(spark, small_source), Workspace(spark, tmp_path)
    )
    assert "PartitionFilters: [isnotnull(ano" in get_physical_plan(
        features_df.filter("ano = 2024")
    )


def test_table_from_different_source_is_rejected_until_rebuilt(
    spark, small_source, awkward_source, tmp_path
):
    sources = Sources(spark, awkward_source)
    workspace = Workspace(spark, tmp_path)
    build_feature_table(spark, small_source, tmp_path)
    with pytest.raises(SourceMismatchError, match="was made from"):
        get_or_build_features(sources, workspace)
    build_feature_table(spark, awkward_source, tmp_path)
    expected = stated("build_feature_table", awkward_source)
    assert_same_rows(get_or_build_features(sources, workspace), expected)


def test_manifest_reflects_column_dropped_on_write(spark, small_source, monkeypatch):
    original_write = Workspace.write_table

    def write_without_year(workspace, name, df):
        original_write(workspace, name, df.drop("ano"))
        return df

    monkeypatch.setattr(Workspace, "write_table", write_without_year)
    manifest_df = export_analysis_tables(spark, small_source)
    assert manifest_df.filter("name = 'feature_table'").first().column_count == 39


def test_export_overwrites_tables_and_keeps_other_files(
    spark, small_source, awkward_source, tmp_path
):
    unrelated_file = tmp_path / "notes.txt"
    unrelated_file.write_text("kept")
    for source in (small_source, awkward_source):
        export_analysis_tables(spark, source, tmp_path)
    exported_df = spark.read.parquet(str(tmp_path / "exports" / "feature_table"))
    assert_same_rows(exported_df, stated("build_feature_table", awkward_source))
    assert unrelated_file.read_text() == "kept"


def test_evaluation_writes_roc_and_precision_recall_curves(
    spark, awkward_source, tmp_path
):
    score_evaluation_report(spark, awkward_source, tmp_path)
    curves = {
        "roc_curve": "roc_curve_points",
        "precision_recall_curve": "precision_recall_points",
    }
    for artifact, name in curves.items():
        assert_same_rows(
            spark.read.parquet(str(tmp_path / artifact)), stated(name, awkward_source)
        )


def test_commit_log_returns_latest_entry(spark, tmp_path):
    commit_log = CommitLog(spark, str(tmp_path / "a [journal]"))
    assert commit_log.latest() is None
    for number in range(12):
        commit_log.append({"number": number, "text": "alfabetização"})
    assert commit_log.latest() == {"number": 11, "text": "alfabetização"}


def test_shared_dir_must_be_configured_on_cluster():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=sc))


def test_workspace_defaults_to_unique_path_in_shared_dir(spark):
    assert Workspace(spark).root.startswith(spark.conf.get("spark.checkpoint.dir"))
    assert Workspace(spark).root != Workspace(spark).root


def test_actions_run_concurrently_and_inherit_caller_job_tags(spark):
    sc = spark.sparkContext
    barrier = threading.Barrier(2, timeout=30)

    def get_tags():
        barrier.wait()
        return sc.getJobTags()

    sc.addJobTag("caller")
    try:
        assert all(
            "caller" in job_tags
            for job_tags in run_concurrently(spark, [get_tags, get_tags])
        )
    finally:
        sc.removeJobTag("caller")


def test_failed_action_cancels_other_actions(spark):
    started = threading.Event()

    def run_long_job():
        started.set()
        return spark.range(10**12).agg(F.max(xxhash64("id"))).first()

    def fail_after_start():
        started.wait()
        raise ZeroDivisionError

    start_time = time.monotonic()
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [run_long_job, fail_after_start, run_long_job], width=2)
    assert time.monotonic() - start_time < 60


def test_cli_lists_all_jobs(capsys):
    cli.main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        discover_jobs()
    )


def test_cli_writes_result_to_parquet_and_catalog(
    spark, small_source, tmp_path, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)
    name = "label_rule_audit"
    cli.main(
        [
            "run",
            name,
            "--source",
            small_source,
            "--output",
            str(tmp_path),
            "--table",
            "audit",
        ]
    )
    for output_df in (spark.read.parquet(str(tmp_path / name)), spark.table("audit")):
        assert_same_rows(output_df, stated(name, small_source))


@pytest.mark.parametrize("extra", [["nonsense"], ["metric_panel", "--stage", "build"]])
def test_cli_rejects_invalid_arguments(extra):
    with pytest.raises(SystemExit, match="2"):
        cli.main(["run", "--source", "anywhere", *extra])
