"""Detect benchmark contamination with a prefix-filtered set similarity join, in pure Spark SQL.

Each window of a benchmark item is a set of shingles. A passage containing ``k`` of its ``n``
shingles must contain one of any ``n - k + 1`` of them, so the join only uses that many, choosing
the rarest in the corpus. See Xiao, Wang, Lin and Yu, 2008, "Efficient similarity joins for
near duplicate detection". Document text is never shuffled.
"""

import math
import string
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_size,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    flatten,
    get,
    least,
    length,
    lit,
    lower,
    octet_length,
    pmod,
    regexp_count,
    regexp_extract_all,
    row_number,
    sequence,
    sort_array,
    split,
    struct,
    translate,
    when,
    xxhash64,
    zeroifnull,
)

from cartilha.functions.numbers import total
from cartilha.operators.joins import (
    Lookup,
    broadcast_limit,
    null_safe_join,
    estimate_row_bytes,
)
from cartilha.session import checkpoint, checkpoint_with_metric

# Java matches this ten times faster than the equivalent negated character class.
_WORD_PATTERN = r"[a-zA-Z0-9\x80-\x{10FFFF}]+"
# The digest distinguishes different texts with duplicate or null ids.
_DOCUMENT_KEYS = ("_doc_id", "_text_digest")


@dataclass(frozen=True)
class MatchConfig:
    """Criteria for matching a benchmark item in a document.

    A window is ``window_words`` consecutive words of an item, or all words of a shorter item. It
    matches a passage of equal length that has at least a ``containment`` fraction of its shingles
    at the same offsets. At 1, the match is exact and ``shingle_words`` only affects performance.
    """

    window_words: int = 10
    shingle_words: int = 5
    containment: float = 1.0

    def __post_init__(self) -> None:
        if not (
            0 < self.shingle_words <= self.window_words and 0 < self.containment <= 1
        ):
            raise ValueError(
                "Shingles must fit into a window, and containment must lie in (0, 1]"
            )


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    config: MatchConfig = MatchConfig(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Find where the full text of each document overlaps ``benchmark_df`` (item_id, text).

    Words are runs of digits, letters and non-ASCII characters, with only A to Z lowercased. The
    result has the id, ``n_words``, ``hit_spans`` (merged, half-open, zero-based word offsets),
    ``n_hit`` (the word count of those spans), sorted ``item_ids`` and ``contaminated``.

    Null and empty texts have no words on either side, and an empty benchmark matches nothing. Rows
    with null or duplicate ids are each matched on their own text. Item ids are deduplicated, and
    items with a null id produce hits but are not listed. Other columns are ignored.
    """
    hits_df = _merge_spans(
        _find_occurrences(docs_df, benchmark_df, config, doc_id, text)
    )
    n_words = (
        zeroifnull(regexp_count(text, lit(_WORD_PATTERN))).cast("long").alias("n_words")
    )
    word_counts_df = docs_df.select(*_document_key(doc_id, text), n_words)
    return null_safe_join(
        word_counts_df, hits_df, _DOCUMENT_KEYS, "left", "merge"
    ).select(
        col("_doc_id").alias(doc_id),
        "n_words",
        zeroifnull("n_hit").alias("n_hit"),
        coalesce("hit_spans", array()).alias("hit_spans"),
        coalesce("item_ids", array()).alias("item_ids"),
        col("n_hit").isNotNull().alias("contaminated"),
    )


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    config: MatchConfig = MatchConfig(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Drop the rows that ``find_contamination`` would flag, preserving all columns."""
    hits_df = (
        _find_occurrences(docs_df, benchmark_df, config, doc_id, text)
        .select(*_DOCUMENT_KEYS)
        .distinct()
    )
    keyed_df = docs_df.select(*_document_key(doc_id, text), struct("*").alias("row"))
    return Lookup(hits_df, _DOCUMENT_KEYS).attach(keyed_df, "left_anti").select("row.*")


def _document_key(doc_id: str, text: str) -> list[Column]:
    return [col(doc_id).alias("_doc_id"), xxhash64(text).alias("_text_digest")]


def _extract_words(text: str) -> Column:
    # lower() is much faster than translate(), but would also lowercase non-ASCII letters.
    lowercased = when(octet_length(text) == length(text), lower(text)).otherwise(
        translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )
    return regexp_extract_all(lowercased, lit(_WORD_PATTERN), 0)


def _start_positions(words: str, width: Column) -> Column:
    """Return the zero-based start positions of all ``width``-word n-grams, or null if none fit."""
    last_start = array_size(words) - width
    return when((last_start >= 0) & (width > 0), sequence(lit(0), last_start))


def _shingle_hash(words: str, start: str, config: MatchConfig) -> Column:
    """Hash the ``width`` words at ``start``, indexing each one to avoid copying a slice."""
    offsets = range(config.shingle_words)
    tokens = (when(col("width") > i, get(words, col(start) + i)) for i in offsets)
    return xxhash64("width", *tokens).alias("shingle")


def _window_shingles(benchmark_df: DataFrame, config: MatchConfig) -> DataFrame:
    """Return one row per item, distinct window and shingle, with its offset in the window."""
    window_size = least(array_size("words"), lit(config.window_words))
    return (
        benchmark_df.select("item_id", _extract_words("text").alias("words"))
        .select("*", explode(_start_positions("words", window_size)).alias("place"))
        .select(
            "item_id", F.slice("words", col("place") + 1, window_size).alias("window")
        )
        .distinct()
        .withColumn("width", least(array_size("window"), lit(config.shingle_words)))
        .select("*", explode(_start_positions("window", col("width"))).alias("offset"))
        .select("*", _shingle_hash("window", "offset", config))
    )


def _find_shingle_matches(
    texts_df: DataFrame, item_shingles_df: DataFrame, config: MatchConfig
) -> DataFrame:
    """Find corpus positions matching a benchmark shingle, with the context a window could span."""
    # Only items shorter than a shingle add widths, so at most ``shingle_words`` rows are collected.
    widths = [
        row.width for row in item_shingles_df.select("width").distinct().collect()
    ]
    is_full_width = col("width") == config.shingle_words
    margin = when(is_full_width, config.window_words - config.shingle_words).otherwise(
        0
    )
    lookback = least("place", margin)
    context = F.slice(
        "words", col("place") - lookback + 1, lookback + col("width") + margin
    )
    shingles_df = (
        texts_df.select(*_DOCUMENT_KEYS, _extract_words("text").alias("words"))
        .select("*", explode(lit(widths).cast("array<int>")).alias("width"))
        .select("*", explode(_start_positions("words", col("width"))).alias("place"))
        .select(
            *_DOCUMENT_KEYS,
            _shingle_hash("words", "place", config),
            "place",
            array_size("words").alias("n_words"),
            (col("place") - lookback).alias("context_start"),
            array_join(context, " ").alias("context"),
        )
    )
    vocab_df = item_shingles_df.select("shingle").distinct()
    return _broadcast_join_in_blocks(
        vocab_df, lambda block_df: shingles_df.join(block_df, "shingle", "left_semi")
    )


def _required_shingles(config: MatchConfig) -> Column:
    n_shingles = array_size("window") - col("width") + 1
    return ceil(lit(config.containment).cast("decimal(10, 9)") * n_shingles)


def _prefix_shingles(
    item_shingles_df: DataFrame, matches_df: DataFrame, config: MatchConfig
) -> DataFrame:
    """Select the rarest shingles of each window: one more than the allowed number of mismatches."""
    frequencies = Lookup(matches_df.groupBy("shingle").count(), ["shingle"])
    rank_window = Window.partitionBy("item_id", "window").orderBy(
        zeroifnull("count"), "offset"
    )
    max_mismatches = (
        array_size("window") - col("width") + 1 - _required_shingles(config)
    )
    ranked_df = frequencies.attach(item_shingles_df).withColumn(
        "rank", row_number().over(rank_window)
    )
    prefix_df = ranked_df.filter(
        (col("rank") <= max_mismatches + 1) & col("count").isNotNull()
    )
    return prefix_df.drop("count", "rank")


def _find_occurrences(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    config: MatchConfig,
    doc_id: str,
    text: str,
) -> DataFrame:
    """Return the document key, item id and span of every benchmark window match."""
    item_shingles_df = checkpoint(_window_shingles(benchmark_df, config))
    texts_df = docs_df.select(*_document_key(doc_id, text), col(text).alias("text"))
    matches_df = _find_shingle_matches(texts_df, item_shingles_df, config)

    size = array_size("window")
    start = col("place") - col("offset")
    within_bounds = (size <= col("n_words")) & start.between(0, col("n_words") - size)
    passage = F.slice(split("context", " "), start - col("context_start") + 1, size)
    matched_offsets = F.filter(
        _start_positions("window", col("width")),
        lambda i: F.slice(passage, i + 1, "width") == F.slice("window", i + 1, "width"),
    )
    is_match = when(
        within_bounds, array_size(matched_offsets) >= _required_shingles(config)
    )
    output_cols = (
        *_DOCUMENT_KEYS,
        "item_id",
        start.alias("start"),
        (start + size).alias("end"),
    )
    return _broadcast_join_in_blocks(
        _prefix_shingles(item_shingles_df, matches_df, config),
        lambda block_df: matches_df.join(block_df, "shingle")
        .filter(is_match)
        .select(*output_cols),
    )


def _broadcast_join_in_blocks(
    benchmark_df: DataFrame, join_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Broadcast the benchmark side to avoid a corpus shuffle and skew from frequent shingles.

    If its estimated size exceeds the broadcast limit, it is split and joined block by block.
    """
    benchmark_df, size_bytes = checkpoint_with_metric(
        benchmark_df, total(estimate_row_bytes(benchmark_df.schema))
    )
    n_blocks = max(
        1, math.ceil(size_bytes / max(1, broadcast_limit(benchmark_df.sparkSession)))
    )
    block_id = (
        pmod(xxhash64(*benchmark_df.columns), lit(n_blocks)) if n_blocks > 1 else lit(0)
    )
    blocks = (broadcast(benchmark_df.filter(block_id == i)) for i in range(n_blocks))
    return reduce(
        DataFrame.unionByName, (checkpoint(join_fn(block_df)) for block_df in blocks)
    )


def _merge_spans(occurrences_df: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans per document. All steps share one shuffle by document."""
    doc_window = Window.partitionBy(*_DOCUMENT_KEYS).orderBy("start")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    spans_df = (
        occurrences_df.withColumn("after_gap", col("start") > prev_max_end)
        .withColumn("span", count_if("after_gap").over(doc_window))
        .groupBy(*_DOCUMENT_KEYS, "span")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            collect_set("item_id").alias("items"),
        )
    )
    merged_df = spans_df.groupBy(*_DOCUMENT_KEYS).agg(
        F.sum(col("end") - col("start")).alias("n_hit"),
        sort_array(collect_list(struct("start", "end"))).alias("hit_spans"),
        sort_array(array_distinct(flatten(collect_list("items")))).alias("item_ids"),
    )
    return checkpoint(merged_df)
