"""Count tokens per section or field by tokenizing each document once.

Tokenizing sections separately would count tokens that the model never sees. Instead, each token
of the full text is mapped to a character span and matched to the section spans it overlaps.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat_ws, lit, octet_length, struct

from cartilha.llm.batches import (
    Kernel,
    annotate,
    annotate_text,
    to_list_array,
    sizes_to_offsets,
    sanitize_text,
)
from cartilha.llm.bpe import Encoder, Tokenizer, token_bytes

# Matches the first sentence or line with its trailing whitespace, then each remaining line.
LEAD_AND_PARAGRAPHS = r"(?P<lead>\A[^\n]+?(?:[.!?]\s+|\n+|\Z))|(?P<paragraph>[^\n]+\n*)"
ALLOCATION_RULES = ("majority", "first", "last")

_SPAN_FIELDS = "name: string, start: long, end: long"
_COUNTS_SCHEMA = (
    "n_tokens long, n_crossing long, n_outside long,"
    f" section_tokens array<struct<{_SPAN_FIELDS}, n_tokens: long>>"
)


def find_sections(
    docs: DataFrame, pattern: str = LEAD_AND_PARAGRAPHS, text_col: str = "text"
) -> DataFrame:
    """Add a ``sections`` column with the span of each regex match, named after its capture group."""

    def kernel(texts: pa.Array) -> dict:
        doc_matches = [
            list(regex.finditer(pattern, text)) for text in texts.to_pylist()
        ]
        return {
            "sections": [
                [(m.lastgroup, *m.span()) for m in matches] for matches in doc_matches
            ]
        }

    return annotate_text(
        docs, text_col, lambda: kernel, f"sections array<struct<{_SPAN_FIELDS}>>"
    )


def concat_fields(
    records: DataFrame, fields: Sequence[str], separator: str = "\n"
) -> DataFrame:
    """Concatenate the fields into the model input ``text`` and add their spans as ``sections``."""
    values = [sanitize_text(name) for name in fields]
    sections, start = [], lit(0).cast("long")
    for name, value in zip(fields, values, strict=True):
        end = start + F.length(value)
        sections.append(
            struct(lit(name).alias("name"), start.alias("start"), end.alias("end"))
        )
        start = end + len(separator)
    return records.withColumns(
        {"text": concat_ws(separator, *values), "sections": array(*sections)}
    )


def count_tokens(
    docs: DataFrame,
    tokenizer: Tokenizer,
    rule: str = "majority",
    text_col: str = "text",
    sections_col: str = "sections",
) -> DataFrame:
    """Add the total token count as ``n_tokens`` and per-section counts as ``section_tokens``.

    Sections are structs of ``name``, ``start`` and ``end``: zero-based, half-open code point spans
    in any order. A token that overlaps several sections is counted in ``n_crossing`` and assigned
    to one of them according to ``rule``:

    - ``majority``: the section with most of its characters, with ties broken as in ``first``;
    - ``first``: the section where it starts; ``last``: the section where it ends.

    Remaining ties between overlapping sections go to the one listed first. Tokens outside every
    section are counted in ``n_outside``, so the counts always sum to ``n_tokens``.

    Null texts and null section lists are treated as empty. Null, empty or out-of-range spans get
    no tokens. Rows are counted independently, without truncation or deduplication, and empty input
    gives empty output. Other columns pass through unless their names collide with the new ones.
    """
    if rule not in ALLOCATION_RULES:
        raise ValueError(f"The rule must be one of {', '.join(ALLOCATION_RULES)}")

    def make_kernel() -> Kernel:
        encoder = Encoder(tokenizer)
        token_sizes = np.array(list(map(len, token_bytes(tokenizer))))

        def kernel(texts: pa.Array, sections: pa.Array) -> dict:
            texts = texts.to_pylist()
            token_ids = [encoder.encode(text) for text in texts]
            token_spans = _character_spans(
                "".join(texts), token_sizes[np.concatenate(token_ids)]
            )
            n_sections = sections.value_lengths().fill_null(0).to_numpy()
            spans = dict(
                zip(
                    sections.type.value_type.names,
                    sections.flatten().flatten(),
                    strict=True,
                )
            )
            section_spans = _to_global_spans(
                spans, n_sections, np.array(list(map(len, texts)))
            )
            counts, n_overlaps = _allocate_tokens(token_spans, section_spans, rule)

            doc_offsets = sizes_to_offsets(list(map(len, token_ids)))
            section_fields = {name: spans[name] for name in ("name", "start", "end")}
            return {
                "n_tokens": np.diff(doc_offsets),
                "n_crossing": np.diff(
                    np.flatnonzero(n_overlaps > 1).searchsorted(doc_offsets)
                ),
                "n_outside": np.diff(
                    np.flatnonzero(n_overlaps == 0).searchsorted(doc_offsets)
                ),
                "section_tokens": to_list_array(
                    n_sections, section_fields | {"n_tokens": counts}
                ),
            }

        return kernel

    inputs = [sanitize_text(text_col), col(sections_col)]
    return annotate(docs, inputs, octet_length(text_col), make_kernel, _COUNTS_SCHEMA)


def _character_spans(
    text: str, token_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's character span, including partially covered multi-byte characters."""
    is_char_start = np.frombuffer(text.encode(), np.uint8) & 0xC0 != 0x80
    cumulative_chars = np.cumsum(is_char_start, dtype=np.int32)
    byte_offsets = sizes_to_offsets(token_sizes)
    return (
        cumulative_chars[byte_offsets[:-1]] - 1,
        cumulative_chars[byte_offsets[1:] - 1],
    )


def _to_global_spans(
    spans: dict[str, pa.Array], n_sections: np.ndarray, text_lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Clip section spans to their document and convert them to offsets in the concatenated text."""
    length = np.repeat(text_lengths, n_sections)
    offset = np.repeat(sizes_to_offsets(text_lengths)[:-1], n_sections)
    start = spans["start"].cast(pa.int64()).fill_null(np.iinfo(np.int64).max).to_numpy()
    end = spans["end"].cast(pa.int64()).fill_null(0).to_numpy()
    return offset + start.clip(0, length), offset + end.clip(0, length)


def _allocate_tokens(
    token_spans: tuple[np.ndarray, np.ndarray],
    section_spans: tuple[np.ndarray, np.ndarray],
    rule: str,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the assigned token count per section and the overlapping section count per token."""
    (token_start, token_end), (section_start, section_end) = token_spans, section_spans
    # Tokens are sorted, so binary search finds the contiguous range that overlaps each section.
    first_token = token_end.searchsorted(section_start, "right")
    counts = np.where(
        section_start < section_end,
        token_start.searchsorted(section_end) - first_token,
        0,
    )
    section_idx = np.repeat(np.arange(len(counts)), counts)
    token_idx = np.arange(len(section_idx)) + np.repeat(
        first_token - sizes_to_offsets(counts)[:-1], counts
    )
    n_overlaps = np.bincount(token_idx, minlength=len(token_start))

    is_crossing = n_overlaps[token_idx] > 1
    section_idx = section_idx[is_crossing]
    token_idx = token_idx[is_crossing]
    start = np.maximum(token_start[token_idx], section_start[section_idx])
    end = np.minimum(token_end[token_idx], section_end[section_idx])
    sort_keys = {"majority": (start, start - end), "first": (start,), "last": (-end,)}[
        rule
    ]
    order = np.lexsort((section_idx, *sort_keys, token_idx))
    rejected_sections = section_idx[order][np.diff(token_idx[order], prepend=-1) == 0]
    return counts - np.bincount(rejected_sections, minlength=len(counts)), n_overlaps
