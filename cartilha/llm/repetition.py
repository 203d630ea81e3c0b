"""Repetition quality filters, computed with a word-level suffix array."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    col,
    lit,
    regexp_count,
    split,
    zeroifnull,
)

from cartilha.llm.batches import annotate_text, to_list_array, sizes_to_offsets

_WORD_CHARACTER = r"[^\x20\x09-\x0D]"
_SYMBOL = r"[#*$%&|<>]"
_REPEATS_SCHEMA = (
    "n_words long, word_chars long, n_repeat_words long, repeat_chars long, longest_repeat long,"
    " repeat_spans array<struct<start: long, end: long>>"
)


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds for repetition within a document.

    A repeat is a sequence of at least ``min_repeat`` words that occurs twice or more, possibly
    overlapping. Every occurrence counts towards coverage, including the first.
    """

    min_repeat: int = 5
    min_words: int = 10
    max_word_percent: int = 20
    max_character_percent: int = 20
    max_longest_repeat: int = 200


def judge_repetition(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules(), text: str = "text"
) -> DataFrame:
    """Add document-level repetition metrics and a ``kept`` flag.

    Words are split on ASCII whitespace. The metrics are ``n_words`` and ``word_chars``; the words
    and characters covered by repeats (``n_repeat_words``, ``repeat_chars``); ``repeat_spans``
    (merged, half-open, zero-based word ranges); ``longest_repeat`` in words; ``n_symbols``; and
    ``n_dup_lines``, the number of non-blank lines that duplicate an earlier line.

    ``base_failed`` flags too few words or too many repeated words. A document is ``kept`` if it
    passes those checks and the limits on repeated characters and the longest repeat. Thresholds
    are inclusive. Null and empty texts have no words and fail. Rows are evaluated independently,
    including duplicates, and empty input gives empty output. Other columns pass through, unless
    an output column of the same name replaces them.
    """
    kernel = partial(_measure_repeats, min_repeat=rules.min_repeat)
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(_WORD_CHARACTER))
    n_dup_lines = array_size(lines) - array_size(array_distinct(lines))
    base_failed = (col("n_words") < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_word_percent * col("n_words")
    )
    within_limits = (col("longest_repeat") <= rules.max_longest_repeat) & (
        100 * col("repeat_chars") <= rules.max_character_percent * col("word_chars")
    )
    return annotate_text(docs, text, lambda: kernel, _REPEATS_SCHEMA).withColumns(
        {
            "n_symbols": zeroifnull(regexp_count(text, lit(_SYMBOL))).cast("long"),
            "n_dup_lines": zeroifnull(n_dup_lines).cast("long"),
            "base_failed": base_failed,
            "kept": ~base_failed & within_limits,
        }
    )


def suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and the longest common prefix (LCP) of each suffix with the next.

    The last symbol must be unique. Uses prefix doubling on the suffixes that are still tied
    (Larsson and Sadakane, 2007, "Faster suffix sorting"). The ranks saved after each pass then
    determine one bit of the LCP lengths.
    """
    size = len(symbols)
    suffixes = np.arange(size)
    tied = np.arange(size)
    keys = symbols
    rank, rank_history = np.zeros(size, np.int64), []
    while len(tied):
        key_order = np.argsort(keys)
        suffixes[tied] = suffixes[tied][key_order]
        is_group_start = np.diff(keys[key_order], prepend=-1) != 0
        rank[suffixes[tied]] = np.maximum.accumulate(tied * is_group_start)
        tied = tied[~(is_group_start & np.append(is_group_start[1:], True))]
        keys = (
            rank[suffixes[tied]] * size + rank[suffixes[tied] + 2 ** len(rank_history)]
        )
        rank_history.append(rank.astype(np.int32))

    lcp = np.zeros(size - 1, np.int64)
    for bit, ranks in reversed(list(enumerate(rank_history[:-1]))):
        lcp[ranks[suffixes[:-1] + lcp] == ranks[suffixes[1:] + lcp]] += 2**bit
    return suffixes, lcp


def _as_symbols(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Encode all words as one symbol array, returning it with word lengths and text offsets.

    Each text gets its own symbol range and end sentinel, so repeats never match across texts.
    """
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten().dictionary_encode()
    codes = words.indices.to_numpy()
    lengths = pc.utf8_length(words.dictionary).to_numpy()[codes]
    text_ids = np.repeat(np.arange(len(texts)), word_lists.value_lengths().to_numpy())
    codes = codes[lengths > 0]
    text_ids = text_ids[lengths > 0]
    lengths = lengths[lengths > 0]

    sizes = np.bincount(text_ids, minlength=len(texts)) + 1
    symbols = np.repeat(np.arange(len(texts)) * (len(words.dictionary) + 1), sizes)
    char_counts = np.zeros(len(symbols), np.int64)
    positions = np.arange(len(text_ids)) + text_ids
    symbols[positions] += codes + 1
    char_counts[positions] = lengths
    return symbols, char_counts, sizes_to_offsets(sizes)


def _measure_repeats(texts: pa.Array, min_repeat: int) -> dict:
    symbols, char_counts, offsets = _as_symbols(texts)
    suffixes, lcp = suffix_array(symbols)
    # A suffix's innermost LCP interval gives the longest repeat starting at that position.
    repeat_lengths = np.empty(len(symbols), np.int64)
    repeat_lengths[suffixes] = np.maximum(np.append(lcp, 0), np.append(0, lcp))
    repeat_lengths[repeat_lengths < min_repeat] = 0

    # A non-maximal repeat ends where an earlier one does, so it adds no coverage.
    positions = np.arange(len(symbols))
    is_covered = np.maximum.accumulate(positions + repeat_lengths) > positions
    starts, ends = np.flatnonzero(np.diff(is_covered, prepend=False)).reshape(-1, 2).T
    span_counts = np.diff(starts.searchsorted(offsets))
    text_starts = np.repeat(offsets[:-1], span_counts)
    return {
        "n_words": np.diff(offsets) - 1,
        "word_chars": np.add.reduceat(char_counts, offsets[:-1]),
        "n_repeat_words": np.add.reduceat(is_covered, offsets[:-1], dtype=np.int64),
        "repeat_chars": np.add.reduceat(char_counts * is_covered, offsets[:-1]),
        "longest_repeat": np.maximum.reduceat(repeat_lengths, offsets[:-1]),
        "repeat_spans": to_list_array(
            span_counts, {"start": starts - text_starts, "end": ends - text_starts}
        ),
    }
