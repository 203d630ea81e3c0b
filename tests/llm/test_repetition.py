"""Test the suffix array and repetition metrics against brute-force references."""

import os
import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from cartilha.llm.queries import document_repetition
from cartilha.llm.repetition import RepetitionRules, judge_repetition, suffix_array
from cartilha.llm.statements import REPETITION_MEASURES_SQL
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    prose,
    run_duckdb_query,
)
from tests.support import assert_same_rows


@settings(max_examples=200, deadline=None, derandomize=True)
@given(symbols=st.lists(st.integers(1, 3), max_size=70))
def test_suffix_array_returns_sorted_suffixes_and_lcp_lengths(symbols):
    symbols = [*symbols, 0]
    suffix_starts, lcp = suffix_array(np.array(symbols))
    suffixes = [symbols[start:] for start in suffix_starts]
    assert suffixes == sorted(symbols[start:] for start in range(len(symbols)))
    assert list(lcp) == [
        len(os.path.commonprefix(suffixes[i : i + 2])) for i in range(len(lcp))
    ]


def test_repetition_metrics_match_brute_force(spark):
    rng = random.Random(8)
    texts = [
        "".join(
            rng.choice(["a", "é#"]) + rng.choice(["  ", "\n", "\t"])
            for _ in range(rng.randrange(45))
        )
        for _ in range(150)
    ]
    texts += [*EDGE_CASE_TEXTS, texts[0]]
    for row, text in zip(
        collect_sorted_by_id(judge_repetition(documents(spark, texts))),
        texts,
        strict=True,
    ):
        text = text or ""
        words = [word.decode() for word in text.encode().split()]
        positions = range(len(words))
        repeat_lengths = [
            max(
                (
                    len(os.path.commonprefix([words[i:], words[j:]]))
                    for j in positions
                    if j != i
                ),
                default=0,
            )
            for i in positions
        ]
        repeat_positions = sorted(
            {
                i + offset
                for i in positions
                if repeat_lengths[i] >= 5
                for offset in range(repeat_lengths[i])
            }
        )
        lines = [line for line in text.split("\n") if line.encode().split()]

        assert [
            i for span in row["repeat_spans"] for i in range(span["start"], span["end"])
        ] == repeat_positions
        assert (row["n_words"], row["word_chars"]) == (len(words), len("".join(words)))
        assert (row["n_repeat_words"], row["repeat_chars"]) == (
            len(repeat_positions),
            sum(len(words[i]) for i in repeat_positions),
        )
        assert row["longest_repeat"] == max(
            (length for length in repeat_lengths if length >= 5), default=0
        )
        assert row["n_dup_lines"] == len(lines) - len(set(lines))
        assert row["n_symbols"] == sum(map(text.count, "#*$%&|<>"))


def test_thresholds_are_inclusive_and_apply_independently(spark):
    max_repeat = RepetitionRules().max_longest_repeat
    short_words = list("vwxyz")
    long_words = [letter * 30 for letter in "vwxyz"]
    cases = [
        (prose(1, 9), True, False),
        (prose(1, 10), False, True),
        (short_words + prose(1, 40) + short_words, False, True),
        (short_words + prose(1, 39) + short_words, True, False),
        (long_words + prose(1, 60) + long_words, False, False),
        (prose(2, max_repeat) + prose(1, 9_000) + prose(2, max_repeat), False, True),
        (
            prose(2, max_repeat + 1) + prose(1, 200_000) + prose(2, max_repeat + 1),
            False,
            False,
        ),
        (["again"] * 200_000, True, False),
        ([], True, False),
    ]
    docs_df = documents(spark, [" ".join(words) for words, *_ in cases]).withColumns(
        {"kept": lit("old"), "n_words": lit(-1)}
    )
    result = collect_sorted_by_id(judge_repetition(docs_df))
    assert [(row["base_failed"], row["kept"]) for row in result] == [
        case[1:] for case in cases
    ]
    assert result[-2]["longest_repeat"] == 199_999
    assert collect_sorted_by_id(judge_repetition(docs_df.limit(0))) == []


def test_sample_corpus_matches_reference_sql(spark, small_source):
    expected = run_duckdb_query(REPETITION_MEASURES_SQL, small_source)
    assert_same_rows(
        document_repetition(spark, small_source).select(*expected.column_names),
        expected,
    )
