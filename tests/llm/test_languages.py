"""Test language identification on held-out documents and known mixtures of synthetic languages."""

import random
import zlib

import pytest
from pyspark.sql.functions import expr, lit

from cartilha.llm.languages import identify_languages, fit_language_model
from cartilha.llm.queries import document_languages
from cartilha.session import create_local_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    read_sample_table,
)

SYLLABLES = {
    "aa": ["ka", "lo", "mi", "en"],
    "bb": ["sch", "ung", "ü", "en"],
    "cc": ["да", "не", "ой"],
}


def generate_text(language, n_words, seed=0):
    rng = random.Random(seed)
    return (
        " ".join("".join(rng.choices(SYLLABLES[language], k=3)) for _ in range(n_words))
        + " "
    )


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (language, generate_text(language, 300, seed))
        for language in SYLLABLES
        for seed in (1, 2)
    ]
    return create_local_df(
        spark, [*rows, (None, "unlabelled"), ("aa", None)], "lang string, text string"
    )


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_model(labelled)


def test_estimates_language_shares_and_ignores_isolated_foreign_word(spark, model):
    mixtures = [
        {"aa": 200},
        {"bb": 150, "aa": 50},
        {"cc": 100, "bb": 70, "aa": 40},
        {"aa": 5_000, "bb": 50_000},
    ]
    segments_per_doc = [
        {lang: generate_text(lang, n_words) for lang, n_words in mixture.items()}
        for mixture in mixtures
    ]
    texts = ["".join(segments.values()) for segments in segments_per_doc] + [
        generate_text("aa", 200) + "ung " + generate_text("aa", 9)
    ]
    *mixture_rows, foreign_word_row = collect_sorted_by_id(
        identify_languages(documents(spark, texts), model)
    )

    for row, segments in zip(mixture_rows, segments_per_doc, strict=True):
        expected = {
            lang: len(text.encode()) / len(row["text"].encode())
            for lang, text in segments.items()
        }
        assert {
            entry["lang"]: entry["share"] for entry in row["languages"]
        } == pytest.approx(expected, abs=0.02)
        assert row["languages"][0] == {"lang": row["lang_pred"], "share": row["score"]}
        assert row["lang_pred"] == max(expected, key=expected.get)
    assert foreign_word_row["languages"] == [{"lang": "aa", "share": 1.0}]


def test_only_texts_without_letters_are_undetermined(spark, model):
    docs_df = documents(spark, [*EDGE_CASE_TEXTS, "🙂 ½ ٣", "k", "k"]).withColumns(
        {"score": lit("old"), "lang": lit("bb")}
    )
    rows = collect_sorted_by_id(identify_languages(docs_df, model))
    for row in rows:
        if any(map(str.isalpha, row["text"] or "")):
            assert row["lang_pred"] in SYLLABLES and 0 < row["score"] <= 1
        else:
            assert (row["lang_pred"], row["score"], row["languages"]) == ("und", 0, [])
    assert rows[-1]["lang_pred"] == rows[-2]["lang_pred"] == "aa"
    assert collect_sorted_by_id(identify_languages(docs_df.limit(0), model)) == []


def test_empty_model_predicts_undetermined_and_ties_break_alphabetically(
    spark, labelled
):
    docs_df = documents(spark, ["words"])
    tied_labels_df = create_local_df(
        spark, [("zz", "words"), ("yy", "words")], "lang string, text string"
    )
    assert (
        identify_languages(docs_df, fit_language_model(labelled.limit(0)))
        .first()
        .lang_pred
        == "und"
    )
    assert (
        identify_languages(docs_df, fit_language_model(tied_labels_df))
        .first()
        .lang_pred
        == "yy"
    )


def test_fit_raises_when_max_languages_is_exceeded(labelled):
    with pytest.raises(ValueError, match="max_languages"):
        fit_language_model(labelled, max_languages=2)


def test_classifies_held_out_documents_without_label_leakage(
    spark, sample_source, tmp_path
):
    docs = read_sample_table(sample_source, "documents")
    rows = collect_sorted_by_id(document_languages(spark, sample_source))
    assert [row["held_out"] for row in rows] == [
        zlib.crc32(str(doc["doc_id"]).encode()) % 4 == 2 for doc in docs
    ]
    is_correct = [
        doc["lang"] == row["lang_pred"]
        for doc, row in zip(docs, rows, strict=True)
        if row["held_out"]
    ]
    assert sum(is_correct) / len(is_correct) >= 0.98

    masked_label = expr("if(crc32(string(doc_id)) % 4 = 2, 'xx', lang)")
    original_df = spark.read.parquet(f"{sample_source}/documents.parquet")
    original_df.withColumn("lang", masked_label).repartition(3).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert collect_sorted_by_id(document_languages(spark, tmp_path)) == rows
