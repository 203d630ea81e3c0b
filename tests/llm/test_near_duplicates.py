"""Test weighted MinHash against exact Jaccard, and near-duplicate clusters against brute force."""

import math
import random
from collections import Counter
from functools import partial
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import lit

from cartilha.llm import near_duplicates
from cartilha.llm.components import connected_components
from cartilha.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from cartilha.llm.shingles import VectorSet, WeightedSampler, fit_tf_idf
from cartilha.llm.tiles import link_similar
from cartilha.operators.joins import BROADCAST_SETTING
from cartilha.session import create_local_df
from tests.llm.support import collect_sorted_by_id, documents, prose
from tests.support import assert_same_rows


def brute_force_components(nodes, edges):
    labels = {node: node for node in nodes}
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        labels = {
            node: low if label == high else label for node, label in labels.items()
        }
    return labels


def weighted_jaccard(left, right):
    left, right = (Counter(dict(zip(*vector, strict=True))) for vector in (left, right))
    return (left & right).total() / (left | right).total()


def apply_random_edits(words, rng, n_edits):
    edited = list(words)
    for position in rng.sample(range(len(edited)), n_edits):
        edited[position] = f"x{rng.randrange(10**9)}"
    return edited


@pytest.mark.parametrize("size", [3, 40, 1_500])
def test_signature_match_rate_approximates_weighted_jaccard(size):
    rng = np.random.default_rng(size)
    sampler = WeightedSampler(4_000, seed=1)
    shingles = np.sort(rng.integers(2**64, size=size + size // 3, dtype=np.uint64))
    vectors = [
        (subset, rng.uniform(0.3, 9, size))
        for subset in (shingles[:size], shingles[-size:])
    ]
    exact_jaccard = weighted_jaccard(*vectors)
    assert np.mean(
        sampler.signature(*vectors[0]) == sampler.signature(*vectors[1])
    ) == pytest.approx(exact_jaccard, abs=0.03)
    assert VectorSet(vectors).jaccard(0, np.array([1])) == pytest.approx(
        [exact_jaccard]
    )


def test_weights_increase_with_term_frequency_and_decrease_with_document_frequency(
    spark,
):
    tf_idf = fit_tf_idf(
        documents(spark, ["a b", "A, b!", "a b", "c d c d"]), 2, smoothing=0.25
    )
    common_idf, rare_idf = (
        1 + math.log(1.25 / (doc_freq + 0.25)) for doc_freq in (3 / 4, 1 / 4)
    )
    assert tf_idf.vector("a b")[1] == pytest.approx([common_idf])
    assert sorted(tf_idf.vector("c d c d")[1]) == pytest.approx(
        [rare_idf, rare_idf * (1 + math.log(2))]
    )


def test_clusters_match_brute_force(spark, monkeypatch):
    """Cover near-threshold variants, chained edits and a shared passage, using many small slices."""
    monkeypatch.setattr(near_duplicates, "_CROWDED_BUCKET", 15)
    rng = random.Random(5)
    passage = prose(0, 70)
    edit_chain = [prose(1, 150)]
    for _ in range(12):
        edit_chain.append(apply_random_edits(edit_chain[-1], rng, 2))
    variants = [
        apply_random_edits(prose(2, 100), rng, rng.randrange(6)) for _ in range(110)
    ]
    variants += [
        apply_random_edits(prose(seed, 100), rng, 1)
        for seed in range(3, 13)
        for _ in range(4)
    ]
    shared_passage_docs = [
        passage + prose(seed, rng.choice([7, 12, 50])) for seed in range(100, 150)
    ]
    texts = [
        " ".join(words) for words in (*edit_chain, *variants, *shared_passage_docs)
    ]
    rng.shuffle(texts)
    docs_df = documents(spark, texts)

    vectors = [
        Counter(dict(zip(*vector, strict=True)))
        for vector in map(fit_tf_idf(docs_df, 5, 0.25).vector, texts)
    ]
    edges = [
        (i, j)
        for (i, left), (j, right) in combinations(enumerate(vectors), 2)
        if (intersection := (left & right).total())
        >= (0.8 - 1e-12) * (left.total() + right.total() - intersection)
    ]
    expected = brute_force_components(range(len(texts)), edges)
    assert 40 < len(set(expected.values())) < len(texts) - 60
    assert_same_rows(
        cluster_near_duplicates(docs_df, SimilarityConfig(slice_bytes=9_000)),
        [(node, label, node == label) for node, label in expected.items()],
    )


@pytest.fixture(scope="module")
def odd_docs(spark):
    long_doc = prose(1, 60_000)
    other_ending = prose(2, 30_000)
    texts = [None, "", "!!!", "???", "Two words", "two, WORDS", "two"]
    texts += map(
        " ".join,
        [long_doc, [*long_doc[:-1], "changed"], long_doc[:30_000] + other_ending],
    )
    rows = [
        *enumerate(texts),
        (20, "a repeat"),
        (20, "a repeat"),
        (-5, "two"),
        (-5, "zebra"),
        (None, "two"),
        (None, "two"),
    ]
    docs_df = create_local_df(spark, rows, "doc_id long, text string")
    return docs_df.withColumns(
        {name: lit("own") for name in ("node", "label", "row", "id", "kept")}
    )


def test_assigns_expected_clusters_to_edge_case_rows(odd_docs):
    clusters = dict(enumerate([0, 0, 2, 3, 4, 4, 6, 7, 7, 9])) | {20: 20, -5: -5}
    expected = [(doc_id, label, doc_id == label) for doc_id, label in clusters.items()]
    assert_same_rows(
        cluster_near_duplicates(odd_docs), expected + [(None, None, True)] * 2
    )


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(odd_docs):
    deduplicated_rows = collect_sorted_by_id(drop_near_duplicates(odd_docs))
    assert [row["doc_id"] for row in deduplicated_rows] == [
        -5,
        0,
        2,
        3,
        4,
        6,
        7,
        9,
        20,
        None,
        None,
    ]
    assert deduplicated_rows[0] == dict.fromkeys(odd_docs.columns, "own") | {
        "doc_id": -5,
        "text": "zebra",
    }


def test_empty_input_produces_no_clusters(spark):
    assert_same_rows(cluster_near_duplicates(documents(spark, [])), [])


@pytest.mark.parametrize(
    ("nodes", "broadcast_bytes"), [(200, 10**7), (8, 0)], ids=["long chain", "salted"]
)
def test_connected_components_match_brute_force(
    spark, configure, nodes, broadcast_bytes
):
    configure(BROADCAST_SETTING, str(broadcast_bytes))
    node_ids = random.Random(6).sample(range(-3, nodes - 3), nodes)
    edges = [
        pair
        for i, pair in enumerate(zip(node_ids, node_ids[1:], strict=False))
        if i != nodes // 3
    ]
    edges += [(node_ids[0], node_ids[0]), edges[0][::-1]]
    components_df = connected_components(
        create_local_df(spark, edges, "node long, other long")
    )
    assert_same_rows(
        components_df,
        [
            entry
            for entry in brute_force_components(node_ids, edges).items()
            if entry[0] != entry[1]
        ],
    )


def test_large_group_is_split_and_yields_far_fewer_edges_than_pairs(spark):
    members_df = spark.range(3_000).selectExpr(
        "0L AS group", "id AS node", "id AS label", "id < 600 AS loose", "1 AS bytes"
    )
    payloads_df = spark.range(3_000).selectExpr(
        "id AS node", "array(id % 3) AS payload"
    )
    edges_df = link_similar(
        members_df,
        payloads_df,
        partial(near_duplicates._make_signature_matcher, 1),
        500,
    )
    assert edges_df.count() < 12_000
    assert_same_rows(
        connected_components(edges_df), [(node, node % 3) for node in range(3, 3_000)]
    )
