"""Test crash recovery of merges, streams and the full run at worst-case failure points."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from cartilha.models.learners import Logistic
from cartilha.plans.assemble.context import MunicipalContext
from cartilha.plans.assemble.merge import (
    LOAD_CUTOFFS,
    IncrementalFeatureTable,
    split_into_loads,
)
from cartilha.plans.full_run import full_run_with_restart
from cartilha.registry import discover_jobs
from cartilha.sources import mergeable
from cartilha.sources.files import CommitLog
from cartilha.sources.mergeable import BUCKETS_SETTING, MergeableTable
from cartilha.sources.tables import FILES_PER_BATCH_SETTING, Sources
from cartilha.sources.workspace import Workspace
from cartilha.streaming.pupils import stream_pupil_scoring
from tests import brute_force
from tests.made_up import SKEWED_MUNICIPALITY, generate_edge_case_tables
from tests.support import assert_same_rows, append_input_file, stated, write_tables


class SimulatedCrash(Exception):
    """Raised to simulate a crash of the entire application."""


def stop(*_):
    raise SimulatedCrash


def crash_after(func):
    def wrapper(*args, **kwargs):
        func(*args, **kwargs)
        raise SimulatedCrash

    return wrapper


def get_file_mtimes(directory):
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


def test_merge_is_order_independent_idempotent_and_atomic(
    spark, awkward_source, tmp_path
):
    sources = Sources(spark, awkward_source)
    features = IncrementalFeatureTable(
        Workspace(spark, tmp_path), MunicipalContext.read(sources)
    )
    first_load, second_load, third_load = split_into_loads(
        sources["pupils"], LOAD_CUTOFFS
    )

    features.merge(third_load)
    snapshot = features.table.read().toArrow()
    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(CommitLog, "append", stop)
        features.merge(first_load)
    assert_same_rows(features.table.read(), snapshot)

    features.merge(first_load)
    features.merge(second_load.unionByName(third_load))
    mtimes_before_replay = get_file_mtimes(tmp_path)
    features.merge(first_load)
    features.merge(first_load.limit(0))
    assert get_file_mtimes(tmp_path) == mtimes_before_replay
    assert_same_rows(
        features.table.read(), stated("build_feature_table", awkward_source)
    )


def buckets_of(files):
    return {Path(file).parent.name for file in files}


def test_single_school_load_rewrites_only_its_bucket(spark, awkward_source, tmp_path):
    sources = Sources(spark, awkward_source)
    features = IncrementalFeatureTable(
        Workspace(spark, tmp_path), MunicipalContext.read(sources)
    )
    late_filter = (
        f"ano = 2024 AND id_escola <=> '{SKEWED_MUNICIPALITY}-1' AND id_aluno % 2 = 0"
    )
    features.merge(sources["pupils"].filter(f"NOT ({late_filter})"))
    files_before = set(features.table.read().inputFiles())

    features.merge(sources["pupils"].filter(late_filter))
    assert len(buckets_of(files_before)) == 8
    assert len(buckets_of(files_before ^ set(features.table.read().inputFiles()))) == 1
    assert_same_rows(
        features.table.read(), stated("build_feature_table", awkward_source)
    )


def test_large_buckets_are_updated_without_shuffling_existing_rows(
    spark, configure, monkeypatch, tmp_path
):
    configure(BUCKETS_SETTING, "2")
    monkeypatch.setattr(mergeable, "_ROWS_WORTH_A_JOB", 10)
    df = spark.range(101).selectExpr("id", "nullif(id % 5, 4) AS key", "'old' AS state")
    table = MergeableTable(spark, str(tmp_path), df.schema, ["key"])
    updates_df = spark.range(1, 2).selectExpr("id AS key", "'new' AS state")
    table.amend([0, 1], updates_df, df.filter("id < 100"), 100)

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(CommitLog, "append", stop)
        table.amend([0, 1], updates_df, df.filter("id = 100"), 1)
    assert_same_rows(table.read(), df.filter("id < 100"))

    shuffled_counts = []
    add_bucket = table._with_bucket
    monkeypatch.setattr(
        table,
        "_with_bucket",
        lambda batch: shuffled_counts.append(batch.count()) or add_bucket(batch),
    )
    table.amend([0, 1], updates_df, df.filter("id = 100"), 1)
    assert shuffled_counts == [1]
    expected = df.selectExpr("id", "key", "if(key = 1, 'new', state) AS state")
    assert_same_rows(table.read(), expected)


def test_upsert_rewrites_only_affected_bucket(spark, configure, tmp_path):
    df = spark.range(100).selectExpr("id", "'old' AS state")
    MergeableTable(spark, str(tmp_path), df.schema, ["id"]).upsert(df)
    configure(BUCKETS_SETTING, "3")
    table = MergeableTable(spark, str(tmp_path), df.schema, ["id"])
    files_before = set(table.read().inputFiles())

    table.upsert(spark.range(7, 8).selectExpr("id", "'new' AS state"))
    assert len(buckets_of(files_before & set(table.read().inputFiles()))) == 7
    assert_same_rows(
        table.read(), [(n, "new" if n == 7 else "old") for n in range(100)]
    )


@pytest.mark.parametrize(
    ("name", "streamed", "sink", "write"),
    [
        ("stream_municipal_rates", "pupils", MergeableTable, "upsert"),
        ("stream_context_enrichment", "pupils", Workspace, "write_table"),
        ("stream_municipal_risk", "scored_pupils", MergeableTable, "upsert"),
        ("stream_daily_score_monitor", "scored_pupils", MergeableTable, "upsert"),
    ],
)
def test_stream_resumes_without_data_loss_or_duplicates(
    spark, configure, awkward_source, tmp_path, name, streamed, sink, write
):
    configure(FILES_PER_BATCH_SETTING, "1")
    tables = generate_edge_case_tables()
    newest_first = sorted(
        tables[streamed], key=lambda row: row["recebido_em"], reverse=True
    )
    source = write_tables(tmp_path / "input", tables | {streamed: newest_first[:1500]})
    job = discover_jobs()[name]
    output = tmp_path / "output"

    # Crash after the batch is written to the sink but before it is committed to the checkpoint.
    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(sink, write, crash_after(getattr(sink, write)))
        job(spark, source, output)
    append_input_file(source, streamed, newest_first[1500:])
    assert_same_rows(job(spark, source, output), stated(name, awkward_source))


def test_stream_scoring_reuses_saved_model_after_restart(
    spark, configure, monkeypatch, awkward_source, tmp_path
):
    configure(FILES_PER_BATCH_SETTING, "2")
    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Workspace, "write_table", crash_after(Workspace.write_table))
        stream_pupil_scoring(spark, awkward_source, tmp_path)

    monkeypatch.setattr(Logistic, "fit", stop)
    scored_df = stream_pupil_scoring(spark, awkward_source, tmp_path)
    expected = brute_force.compute_logistic_scores(awkward_source)
    assert_same_rows(
        scored_df.select("id_aluno", "risco"),
        list(
            zip(expected.id_aluno.tolist(), 1 - expected.prob_alfabetizado, strict=True)
        ),
    )
