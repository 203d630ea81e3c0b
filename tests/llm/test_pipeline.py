"""Test the pipeline end to end on a synthetic corpus with rows for each stage to filter out."""

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from cartilha.llm import stages
from cartilha.llm.tables import SCHEMAS
from cartilha.session import create_local_df
from tests.llm.support import collect_sorted_by_id, documents, prose


def write_source(spark, source_dir, docs_df, benchmark_items):
    docs_df.write.parquet(str(source_dir / "documents.parquet"))
    create_local_df(spark, benchmark_items, SCHEMAS["benchmark"]).write.parquet(
        str(source_dir / "benchmark.parquet")
    )
    return str(source_dir)


def test_each_stage_drops_only_the_expected_documents(spark, tmp_path):
    clean_texts = {doc_id: " ".join(prose(doc_id, 150)) for doc_id in range(20)} | {
        20: " ".join(prose(20, 50_000))
    }
    benchmark_text = " ".join(prose(99, 25))
    dropped_by_stage = {
        "language_id": {30: None, 31: "", 32: " ".join(map(str, range(50)))},
        "quality_rules": {40: "too short", 41: "once more and again " * 30},
        "near_dedup": {50: clean_texts[1], 51: clean_texts[2].upper() + " and a bit"},
        "decontamination": {60: f"{' '.join(prose(60, 100))} {benchmark_text}"},
    }
    texts = clean_texts | {
        doc_id: text
        for cases in dropped_by_stage.values()
        for doc_id, text in cases.items()
    }
    rows = [
        (doc_id, text, "xx" if doc_id % 5 else None, None, None)
        for doc_id, text in texts.items()
    ]
    docs_df = create_local_df(spark, [*rows, rows[3]], SCHEMAS["documents"])
    docs_df = docs_df.withColumns(
        {name: lit("own") for name in ("score", "kept", "row", "n_words")}
    )
    source = write_source(spark, tmp_path / "input", docs_df, [(1, benchmark_text)])

    result = collect_sorted_by_id(
        corpus_pipeline.run(spark, source, tmp_path / "output")
    )
    remaining_ids = set(texts)
    for stage_name, cases in dropped_by_stage.items():
        stage_df = spark.read.parquet(str(tmp_path / "output" / stage_name))
        remaining_ids -= set(cases)
        assert stage_df.dtypes == docs_df.dtypes
        assert {
            row.doc_id for row in stage_df.select("doc_id").collect()
        } == remaining_ids
    assert [(row["doc_id"], row["text"], row["kept"]) for row in result] == [
        (*doc, "own") for doc in clean_texts.items()
    ]
    assert all(
        row["round_trip"] and row["n_tokens"] == len(row["token_ids"]) > 0
        for row in result
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    source = write_source(
        spark, tmp_path, create_local_df(spark, [], SCHEMAS["documents"]), []
    )
    assert corpus_pipeline.run(spark, source).collect() == []


@pytest.mark.parametrize("label", [None, "xx"])
def test_language_filter_keeps_texts_with_letters_with_or_without_labels(spark, label):
    docs_df = documents(spark, ["words", "123", None]).withColumn(
        "lang", lit(label).cast("string")
    )
    assert [
        row.text
        for row in stages.keep_identified_language(spark, docs_df, "").collect()
    ] == ["words"]
