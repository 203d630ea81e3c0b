"""Near-duplicate clustering using weighted MinHash over TF-IDF shingles.

Texts whose signatures match in a band share an LSH bucket. Every edge between different texts is
verified with the exact weighted Jaccard similarity, and bucket sizes are not capped:

1. Exclude exact duplicates and texts with too many unique MinHash samples from the search.
2. Verify each text against its hub, the most central text in its buckets. This resolves a cluster
   of near duplicates with one comparison per member.
3. In buckets that still contain several clusters, compare signatures across clusters, in tiles.
4. Verify the resulting groups of similar texts across clusters, again in tiles.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    max_by,
    octet_length,
    posexplode,
    sha2,
    struct,
    to_json,
    unhex,
    xxhash64,
)

from cartilha.llm.batches import Kernel, annotate_text, to_list_array, sanitize_text
from cartilha.llm.components import connected_components
from cartilha.llm.shingles import TfIdf, VectorSet, WeightedSampler, fit_tf_idf
from cartilha.llm.tiles import link_similar
from cartilha.operators.joins import Lookup
from cartilha.session import checkpoint

_HUB_PASSES = 4
# Buckets with more unresolved texts than this get another hub pass before they are tiled.
_CROWDED_BUCKET = 1_000
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and search parameters for near-duplicate detection.

    With the defaults, the false negative rate is about 1 in 10,000 for pairs exactly at the
    threshold, and below 1 in a million at 0.85. See ``fit_tf_idf`` for ``idf_smoothing``.
    ``slice_bytes`` limits the data held per task and does not affect the clusters.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    band_samples: int = 5
    idf_smoothing: float = 0.25
    seed: int = 42
    slice_bytes: int = 1024 * 1024

    @property
    def samples(self) -> int:
        return self.bands * self.band_samples

    @property
    def min_agreement(self) -> int:
        """Minimum matching samples to verify a pair: four standard deviations below threshold."""
        std_dev = math.sqrt(self.samples * self.threshold * (1 - self.threshold))
        return math.floor(self.samples * self.threshold - 4 * std_dev)


def cluster_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return one row per document with its integer id, ``class_id`` and ``kept``.

    A cluster is a connected component of exact or near duplicates. ``class_id`` is its smallest
    document id, and that document is the one kept. Texts are compared in full.

    Null texts are treated as empty, and texts without words match only exact duplicates. Rows that
    share an id are deduplicated, keeping the text that sorts last. Rows with a null id are not
    compared and are kept with a null ``class_id``. Empty input gives empty output, and other
    columns are ignored.
    """
    nodes = docs.select(col(doc_id).cast("long").alias("node"), col(text).alias("text"))
    nodes = _deduplicate_by_id(nodes, "node", "text")
    label = col("label")
    return (
        _find_duplicate_labels(nodes, config)
        .attach(nodes.select("node"))
        .select(
            col("node").alias(doc_id),
            coalesce(label, "node").alias("class_id"),
            label.isNull().alias("kept"),
        )
    )


def drop_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the documents that ``cluster_near_duplicates`` keeps, with all their columns."""
    nodes = _deduplicate_by_id(docs, doc_id, text).select(
        col(doc_id).cast("long").alias("node"),
        col(text).alias("text"),
        struct("*").alias("row"),
    )
    return (
        _find_duplicate_labels(nodes, config)
        .attach(nodes.drop("text"), "left_anti")
        .select("row.*")
    )


def _deduplicate_by_id(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Keep one row per non-null id. Only rows with duplicate ids (usually none) are shuffled."""
    rows = docs.select(
        col(doc_id).alias("id"),
        sanitize_text(text).alias("text"),
        struct("*").alias("row"),
    )
    counts = rows.groupBy("id").agg(count("id").alias("rows"))
    duplicate_ids = Lookup(counts.filter(col("rows") > 1).select("id"), ["id"])
    if duplicate_ids.is_empty:
        return docs
    versions = duplicate_ids.attach(rows, "left_semi").groupBy("id")
    deduplicated = versions.agg(
        max_by("row", struct("text", to_json("row"))).alias("row")
    )
    return (
        duplicate_ids.attach(rows, "left_anti")
        .select("row.*")
        .union(deduplicated.select("row.*"))
    )


def _find_duplicate_labels(rows: DataFrame, config: SimilarityConfig) -> Lookup:
    """Return the cluster ``label`` of each ``node`` that is not the smallest in its cluster."""
    texts = rows.filter(col("node").isNotNull()).select(
        "node", sanitize_text("text").alias("text")
    )
    weights = fit_tf_idf(texts, config.shingle_words, config.idf_smoothing)
    signatures = checkpoint(_compute_signatures(texts, weights, config))

    digest_groups = signatures.groupBy("digest").agg(
        F.min("node").alias("other"), count("*").alias("rows")
    )
    with_canonical_id = Lookup(
        digest_groups.filter(col("rows") > 1).drop("rows"), ["digest"]
    ).attach(signatures)
    is_exact_duplicate = coalesce(col("node") > col("other"), lit(False))
    unique_docs = with_canonical_id.filter(
        ~is_exact_duplicate & (array_size("signature") > 0)
    )
    candidates = _find_candidates(
        unique_docs.select("node", "bytes", "signature"), config
    )

    verify = partial(
        link_similar,
        payloads=texts.withColumnRenamed("text", "payload"),
        comparison=partial(_make_jaccard_matcher, weights, config.threshold),
        slice_bytes=config.slice_bytes,
    )
    hub_clusters = connected_components(_link_to_hubs(candidates, verify))
    edges = [
        with_canonical_id.filter(is_exact_duplicate).select("node", "other"),
        hub_clusters.withColumnRenamed("label", "other"),
        *_link_across_clusters(candidates, hub_clusters, signatures, verify, config),
    ]
    return Lookup(connected_components(reduce(DataFrame.unionByName, edges)), ["node"])


def _compute_signatures(
    texts: DataFrame, weights: TfIdf, config: SimilarityConfig
) -> DataFrame:
    """Compute each text's digest, byte size and MinHash signature (empty if it has no words)."""

    def compute_signature(sampler: WeightedSampler, text: str) -> np.ndarray:
        shingles, values = weights.vector(text)
        return (
            sampler.signature(shingles, values)
            if len(shingles)
            else np.empty(0, np.int32)
        )

    def kernel(sampler: WeightedSampler, column: pa.Array) -> dict:
        signatures = [compute_signature(sampler, text) for text in column.to_pylist()]
        return {
            "signature": to_list_array(
                list(map(len, signatures)), np.concatenate(signatures)
            )
        }

    def make_kernel() -> Kernel:
        return partial(kernel, WeightedSampler(config.samples, config.seed))

    return annotate_text(texts, "text", make_kernel, "signature array<int>").select(
        "node",
        unhex(sha2("text", 256)).alias("digest"),
        octet_length("text").alias("bytes"),
        "signature",
    )


def _find_candidates(signatures: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return near-duplicate candidates with their shared ``buckets`` and ``centrality``.

    A widely quoted passage creates large buckets of otherwise dissimilar texts. Most of their
    samples are unique, so they cannot reach ``min_agreement`` with any other text and are pruned.
    """
    band_width = config.band_samples
    band_hashes = [
        xxhash64(lit(band), F.slice("signature", band * band_width + 1, band_width))
        for band in range(config.bands)
    ]
    members = signatures.select("node", explode(array(*band_hashes)).alias("bucket"))
    shared_buckets = Lookup(
        members.groupBy("bucket").count().filter(col("count") > 1), ["bucket"]
    )
    node_buckets = (
        shared_buckets.attach(members, "inner")
        .groupBy("node")
        .agg(
            collect_list("bucket").alias("buckets"), F.sum("count").alias("centrality")
        )
    )
    colliding = Lookup(node_buckets, ["node"]).attach(signatures, "inner")

    samples = colliding.select("node", posexplode("signature").alias("sample", "value"))
    sample_counts = samples.groupBy("sample", "value").agg(
        F.min("node").alias("node"), count("*").alias("n")
    )
    unique_sample_counts = sample_counts.filter(col("n") == 1).groupBy("node").count()
    unmatchable = unique_sample_counts.filter(
        col("count") > config.samples - config.min_agreement
    )
    candidates = Lookup(unmatchable.select("node"), ["node"]).attach(
        colliding, "left_anti"
    )
    return checkpoint(candidates.drop("signature"))


def _link_to_hubs(
    candidates: DataFrame, verify: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Verify each text against one hub, retrying unmatched texts in large buckets with new hubs."""
    members = candidates.select(
        "node", "bytes", "centrality", explode("buckets").alias("bucket")
    )
    edges = []
    for _ in range(_HUB_PASSES):
        most_central = F.max(struct("centrality", "node", "bytes")).alias("hub")
        hubs = Lookup(members.groupBy("bucket").agg(most_central), ["bucket"])
        assignments = (
            hubs.attach(members).groupBy("node", "bytes").agg(F.max("hub").alias("hub"))
        )
        assignments = checkpoint(assignments.filter(col("node") != col("hub.node")))
        group = col("hub.node").alias("group")
        hub_nodes = assignments.select(group, "hub.node", "hub.bytes").distinct()
        hub_groups = assignments.select(group, "node", "bytes").unionByName(hub_nodes)
        is_hub = col("node") == col("group")
        edges.append(
            verify(hub_groups.withColumns({"label": col("node"), "loose": is_hub}))
        )

        resolved_nodes = (
            edges[-1].select("node").union(hub_nodes.select("node")).distinct()
        )
        members = Lookup(resolved_nodes, ["node"]).attach(members, "left_anti")
        bucket_sizes = members.groupBy("bucket").count()
        large_buckets = Lookup(
            bucket_sizes.filter(col("count") > _CROWDED_BUCKET).drop("count"),
            ["bucket"],
        )
        if large_buckets.is_empty:
            break
        members = checkpoint(large_buckets.attach(members, "left_semi"))
    return reduce(DataFrame.unionByName, edges)


def _link_across_clusters(
    candidates: DataFrame,
    hub_clusters: DataFrame,
    signatures: DataFrame,
    verify: Callable[[DataFrame], DataFrame],
    config: SimilarityConfig,
) -> list[DataFrame]:
    """Return edges between near duplicates that share a bucket but were not linked via a hub."""
    labelled = Lookup(hub_clusters, ["node"]).attach(candidates)
    labelled = labelled.withColumn("label", coalesce("label", "node"))
    signature_bytes = lit(4 * config.samples).alias("bytes")
    buckets = labelled.select(
        "node", "label", signature_bytes, explode("buckets").alias("group")
    )
    signature_matches = link_similar(
        _find_unresolved_members(buckets),
        signatures.select("node", col("signature").alias("payload")),
        partial(_make_signature_matcher, config.min_agreement),
        config.slice_bytes,
    )
    if signature_matches.isEmpty():
        return []
    components = connected_components(signature_matches).withColumnRenamed(
        "label", "group"
    )
    members = components.union(components.select("group", "group").distinct())
    labelled_members = Lookup(
        labelled.select("node", "label", "bytes"), ["node"]
    ).attach(members)
    return [verify(_find_unresolved_members(labelled_members))]


def _find_unresolved_members(members: DataFrame) -> DataFrame:
    """Return the members of groups with multiple labels.

    ``loose`` flags members whose label is not the most frequent in their group.
    """
    counts = members.groupBy("group", "label").count()
    groups = counts.groupBy("group").agg(
        F.max(struct("count", "label"))["label"].alias("leading"),
        count("*").alias("labels"),
    )
    mixed_groups = Lookup(groups.filter(col("labels") > 1).drop("labels"), ["group"])
    has_minority_label = col("label") != col("leading")
    return checkpoint(
        mixed_groups.attach(members, "inner")
        .withColumn("loose", has_minority_label)
        .drop("leading")
    )


def _make_signature_matcher(
    min_agreement: int, signatures: Sequence[np.ndarray]
) -> Callable:
    matrix = np.array(signatures)
    return (
        lambda index, other_indices: (matrix[other_indices] == matrix[index]).sum(
            axis=1
        )
        >= min_agreement
    )


def _make_jaccard_matcher(
    weights: TfIdf, threshold: float, texts: Sequence[str]
) -> Callable:
    vectors = VectorSet(list(map(weights.vector, texts)))
    return (
        lambda index, other_indices: vectors.jaccard(index, other_indices)
        >= threshold - _ROUNDING_TOLERANCE
    )
