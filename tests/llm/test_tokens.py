"""Test BPE round trips and parity with tiktoken, and token attribution against brute force."""

import hashlib
import os
import random
from pathlib import Path

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from cartilha.llm import bpe, queries
from cartilha.llm.token_counts import (
    ALLOCATION_RULES,
    count_tokens,
    find_sections,
    concat_fields,
)
from cartilha.session import create_local_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    prose,
    read_sample_table,
)

SINGLE_BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}
SECTIONED_DOCS_SCHEMA = "doc_id long, text string, sections array<struct<name: string, start: int, end: int>>"


def build_tiktoken_encoding(ranks):
    return tiktoken.Encoding(
        "own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def tokenizer():
    return bpe.build_tokenizer(bpe.read_ranks())


@pytest.fixture(scope="module")
def encoder(tokenizer):
    return bpe.Encoder(tokenizer)


@pytest.fixture(scope="module")
def yardstick():
    return build_tiktoken_encoding(bpe.read_ranks())


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@settings(max_examples=400, deadline=None, derandomize=True)
@given(
    text=st.text(st.characters(exclude_categories=["Cs"]) | st.sampled_from(" \n's1a."))
)
def test_encoding_matches_tiktoken(encoder, yardstick, text):
    assert encoder.encode(text).tolist() == yardstick.encode_ordinary(text)


@pytest.mark.parametrize("pattern", [r"\p{L}+", r"\p{N}+", r"\s+"])
def test_unicode_character_classes_match_tiktoken(pattern):
    text = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    reference = tiktoken.Encoding(
        "own",
        pat_str=pattern.rstrip("+"),
        mergeable_ranks=SINGLE_BYTE_RANKS,
        special_tokens={},
    )
    bpe_encoder = bpe.Encoder(bpe.build_tokenizer(SINGLE_BYTE_RANKS, pattern))
    assert set("".join(bpe_encoder.split(text))) == set(
        reference.decode(reference.encode_ordinary(text))
    )


def test_recently_added_unicode_letters_are_split_as_symbols(encoder, yardstick):
    text = "\U000323b0's café꟎'re 1\U00011de0'd"
    assert encoder.split(text)[:2] == ["\U000323b0'", "s"]
    assert encoder.encode(text).tolist() == yardstick.encode_ordinary(text)


def test_encoding_matches_tiktoken_with_custom_rank_file_and_full_cache(monkeypatch):
    monkeypatch.setattr(bpe, "_MEMO_ENTRIES", 7)
    ranks = bpe.read_ranks(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    encoder = bpe.Encoder(bpe.build_tokenizer(ranks))
    text = " ".join(prose(1, 500) + EDGE_CASE_TEXTS[1:])
    assert encoder.encode(text).tolist() == build_tiktoken_encoding(
        ranks
    ).encode_ordinary(text)
    assert len(encoder) <= 7


def test_encoder_prefers_whole_token_then_lowest_rank_then_leftmost_merge():
    encoder = bpe.Encoder(
        bpe.build_tokenizer(
            SINGLE_BYTE_RANKS | {b"bc": 256, b"ab": 257, b"aa": 258, b"xyz": 259}
        )
    )
    encoded = [encoder.encode(text).tolist() for text in ("abc", "aaa", "xyz", "xyzx")]
    assert encoded == [[97, 256], [258, 97], [259], [120, 121, 122, 120]]


@pytest.mark.parametrize("ranks", [{b"a": 0}, SINGLE_BYTE_RANKS | {b"ab": 300}])
def test_rejects_incomplete_vocabulary(ranks):
    with pytest.raises(ValueError, match="must"):
        bpe.build_tokenizer(ranks)


def test_edge_case_long_and_duplicate_texts_round_trip(spark, tokenizer, yardstick):
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(prose(2, 100_000)),
        "ab" * 3_000,
        "twice",
        "twice",
    ]
    docs_df = documents(spark, texts).withColumns(
        {"n_tokens": lit("old"), "note": lit("kept")}
    )
    rows = collect_sorted_by_id(bpe.decode(bpe.encode(docs_df, tokenizer), tokenizer))
    assert collect_sorted_by_id(bpe.encode_and_decode(docs_df, tokenizer)) == rows
    for row, text in zip(rows, texts, strict=True):
        assert row["token_ids"] == yardstick.encode_ordinary(text or "")
        assert row["decoded"] == (text or "").encode()
        assert (row["text"], row["n_tokens"], row["note"]) == (
            text,
            len(row["token_ids"]),
            "kept",
        )
    assert (
        collect_sorted_by_id(
            bpe.decode(bpe.encode(docs_df.limit(0), tokenizer), tokenizer)
        )
        == []
    )


def test_decode_handles_null_and_unknown_token_ids(spark):
    token_ids_df = create_local_df(
        spark,
        enumerate([None, [], [104, None, -1, 256, 0xC3]]),
        "doc_id long, token_ids array<int>",
    )
    decoded = [
        row["decoded"]
        for row in collect_sorted_by_id(
            bpe.decode(token_ids_df, bpe.build_tokenizer(SINGLE_BYTE_RANKS))
        )
    ]
    assert decoded == [None, b"", b"h" + b"\xef\xbf\xbd" * 3 + b"\xc3"]


def test_sample_corpus_digests_and_counts_match_tiktoken(
    spark, small_source, yardstick
):
    digest_rows = collect_sorted_by_id(queries.token_round_trips(spark, small_source))
    count_rows = collect_sorted_by_id(queries.section_token_counts(spark, small_source))
    for doc, digest_row, count_row in zip(
        read_sample_table(small_source, "documents"),
        digest_rows,
        count_rows,
        strict=True,
    ):
        token_ids = yardstick.encode_ordinary(doc["text"])
        assert list(digest_row.values()) == [
            doc["doc_id"],
            len(token_ids),
            sha256(",".join(map(str, token_ids))),
            sha256(doc["text"]),
        ]
        assert (
            count_row["n_tokens"]
            == sum(section["n_tokens"] for section in count_row["section_tokens"])
            == len(token_ids)
        )


def brute_force_counts(encoding, text, sections, rule):
    byte_to_char = [i for i, character in enumerate(text) for _ in character.encode()]
    counts = [0] * len(sections)
    n_crossing = 0
    n_outside = 0
    for token in encoding.decode_tokens_bytes(encoding.encode_ordinary(text)):
        char_positions, byte_to_char = (
            set(byte_to_char[: len(token)]),
            byte_to_char[len(token) :],
        )
        overlaps = {
            i: char_positions & set(range(*span))
            for i, (_, *span) in enumerate(sections)
        }
        candidates = [
            (
                {
                    "majority": (-len(overlap), min(overlap)),
                    "first": min(overlap),
                    "last": -max(overlap),
                }[rule],
                i,
            )
            for i, overlap in overlaps.items()
            if overlap
        ]
        n_crossing = n_crossing + (len(candidates) > 1)
        n_outside = n_outside + (not candidates)
        if candidates:
            counts[min(candidates)[1]] += 1
    return counts, n_crossing, n_outside


@pytest.mark.parametrize("rule", ALLOCATION_RULES)
def test_token_attribution_matches_brute_force_for_random_spans(
    spark, tokenizer, yardstick, rule
):
    rng = random.Random(3)
    texts = [
        *EDGE_CASE_TEXTS[1:],
        *(" ".join(prose(seed, 12)) for seed in range(20)),
    ] * 3
    spans = [
        [
            ("s", rng.randint(-3, 60), rng.randint(-3, 90))
            for _ in range(rng.randrange(7))
        ]
        for _ in texts
    ]
    docs_df = create_local_df(
        spark, zip(range(len(texts)), texts, spans, strict=True), SECTIONED_DOCS_SCHEMA
    )
    for row, text, sections in zip(
        collect_sorted_by_id(count_tokens(docs_df, tokenizer, rule)),
        texts,
        spans,
        strict=True,
    ):
        counts = [section["n_tokens"] for section in row["section_tokens"]]
        assert (counts, row["n_crossing"], row["n_outside"]) == brute_force_counts(
            yardstick, text, sections, rule
        )
        assert sum(counts) + row["n_outside"] == row["n_tokens"]


@pytest.mark.parametrize(
    ("rule", "expected"),
    [("first", [1, 0, 1]), ("last", [0, 0, 2]), ("majority", [0, 0, 2])],
)
def test_token_spanning_two_fields_follows_allocation_rule(
    spark, tokenizer, rule, expected
):
    records_df = create_local_df(
        spark, [(" w", None, "orld peace")], "title string, gap string, text string"
    )
    (row,) = count_tokens(
        concat_fields(records_df, records_df.columns, ""), tokenizer, rule
    ).collect()
    assert (row.text, row.n_tokens, row.n_crossing) == (" world peace", 2, 1)
    assert [section.n_tokens for section in row.section_tokens] == expected


def test_no_tokens_are_attributed_to_null_texts_sections_or_spans(spark, tokenizer):
    rows = [
        (0, None, [("s", 0, 5)]),
        (1, " world", None),
        (2, " world", [None, ("s", None, 5), ("s", 0, None)]),
    ]
    docs_df = create_local_df(spark, rows, SECTIONED_DOCS_SCHEMA).withColumn(
        "n_outside", lit("old")
    )
    result = collect_sorted_by_id(count_tokens(docs_df, tokenizer))
    assert [(row["n_tokens"], row["n_outside"]) for row in result] == [
        (0, 0),
        (1, 1),
        (1, 1),
    ]
    assert (
        collect_sorted_by_id(count_tokens(find_sections(docs_df.limit(0)), tokenizer))
        == []
    )


def test_lead_and_paragraph_sections_cover_long_text(spark, tokenizer):
    text = "First one. Then more\n\n" + "a further line\n" * 30_000
    (row,) = collect_sorted_by_id(
        count_tokens(find_sections(documents(spark, [text])), tokenizer)
    )
    lead, second, *rest = row["section_tokens"]
    assert lead == {"name": "lead", "start": 0, "end": 11, "n_tokens": 3}
    assert (second["name"], len(rest), row["n_crossing"], row["n_outside"]) == (
        "paragraph",
        30_000,
        1,
        0,
    )
