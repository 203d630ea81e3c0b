"""Test benchmark overlap detection against a brute-force reference."""

import math
import random
import re

import pytest
from pyspark.sql.functions import lit

from cartilha.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    find_contamination,
)
from cartilha.llm.queries import benchmark_overlap
from cartilha.llm.statements import BENCHMARK_OVERLAP_SQL
from cartilha.operators.joins import BROADCAST_SETTING
from cartilha.session import create_local_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_native_plans,
    collect_sorted_by_id,
    documents,
    prose,
    run_duckdb_query,
)
from tests.support import assert_same_rows

ITEMS_SCHEMA = "item_id long, text string"


def words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_overlap(text, items, config):
    doc_words = words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        window_size = min(len(words(item)), config.window_words)
        shingle_size = min(window_size, config.shingle_words)
        offsets = range(window_size - shingle_size + 1)
        for item_start in range(
            len(words(item)) - window_size + 1 if window_size else 0
        ):
            window = words(item)[item_start : item_start + window_size]
            for start in range(len(doc_words) - window_size + 1):
                n_matches = sum(
                    window[k : k + shingle_size]
                    == doc_words[start + k : start + k + shingle_size]
                    for k in offsets
                )
                if n_matches >= math.ceil(config.containment * len(offsets)):
                    hit_positions.update(range(start, start + window_size))
                    matched_ids.add(item_id)
    return len(doc_words), hit_positions, sorted(matched_ids - {None})


@pytest.mark.parametrize(
    ("matching", "broadcast_bytes"),
    [
        (MatchConfig(), 10**7),
        (MatchConfig(6, 2, 0.6), 10**7),
        (MatchConfig(8, 3), 15_000),
    ],
    ids=["exact", "partial", "in blocks"],
)
def test_contamination_matches_brute_force(
    spark, configure, stored_plans, matching, broadcast_bytes
):
    configure(BROADCAST_SETTING, str(broadcast_bytes))
    rng = random.Random(4)

    def generate_text(length):
        return "".join(
            rng.choice(["a", "A", "é", "É", "b7"]) + rng.choice(" ,\n_")
            for _ in range(length)
        )

    items = [
        (rng.choice([None, 2, 10, n]), generate_text(rng.choice([3, 4, 6, 9, 10, 14])))
        for n in range(14)
    ]
    items += [(90, None), (91, "..."), items[0], (92, EDGE_CASE_TEXTS[5])]
    texts = [
        generate_text(rng.randrange(9))
        + rng.choice(items[:14])[1][rng.randrange(6) :]
        + generate_text(rng.randrange(9))
        for _ in range(60)
    ]
    texts += EDGE_CASE_TEXTS
    result_df = find_contamination(
        documents(spark, texts), create_local_df(spark, items, ITEMS_SCHEMA), matching
    )

    for row, text in zip(collect_sorted_by_id(result_df), texts, strict=True):
        n_words, hit_positions, matched_ids = brute_force_overlap(text, items, matching)
        span_positions = [
            i for span in row["hit_spans"] for i in range(span["start"], span["end"])
        ]
        assert (row["n_words"], span_positions, row["item_ids"]) == (
            n_words,
            sorted(hit_positions),
            matched_ids,
        )
        assert (row["n_hit"], row["contaminated"]) == (
            len(hit_positions),
            bool(hit_positions),
        )
    assert_native_plans(stored_plans, result_df)


def test_ignores_nine_word_overlap_and_detects_match_at_end_of_long_text(spark):
    item_words = prose(1, 30)
    filler_words = prose(2, 150_000)
    rows = [
        (1, item_words[:9]),
        (2, filler_words + item_words[5:15]),
        (None, item_words),
        (None, ["clean"]),
        (3, item_words),
        (3, item_words),
        (3, ["clean"]),
    ]
    docs_df = create_local_df(
        spark,
        [(doc_id, " ".join(doc_words)) for doc_id, doc_words in rows],
        "doc_id long, text string",
    )
    docs_df = docs_df.withColumns(
        {name: lit("own") for name in ("words", "n_hit", "row", "_doc_id")}
    )
    benchmark_df = create_local_df(
        spark, [(7, " ".join(item_words).upper())], ITEMS_SCHEMA
    ).withColumn("window", lit(1))

    assert_same_rows(
        find_contamination(docs_df, benchmark_df).select("doc_id", "n_hit"),
        [(1, 0), (2, 10), (None, 30), (None, 0), (3, 30), (3, 30), (3, 0)],
    )
    assert_same_rows(
        drop_contaminated(docs_df, benchmark_df),
        docs_df.filter("doc_id = 1 OR text = 'clean'"),
    )


def test_empty_inputs_produce_no_matches(spark):
    docs_df = documents(spark, ["one two"])
    benchmark_df = create_local_df(spark, [(1, "one")], ITEMS_SCHEMA)
    assert_same_rows(
        find_contamination(docs_df, benchmark_df.limit(0)), [(0, 2, 0, [], [], False)]
    )
    assert_same_rows(find_contamination(docs_df.limit(0), benchmark_df), [])


def test_sample_corpus_matches_reference_sql(spark, small_source):
    expected = run_duckdb_query(BENCHMARK_OVERLAP_SQL, small_source)
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(benchmark_overlap(spark, small_source), expected)
