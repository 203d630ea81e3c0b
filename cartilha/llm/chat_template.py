"""Format conversations as training text with a loss mask and parse them back, in pure Spark SQL."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    col,
    collect_list,
    concat,
    lit,
    octet_length,
    regexp_replace,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
)

from cartilha.llm.batches import sanitize_text
from cartilha.llm.expressions import bind_once
from cartilha.llm.reply_trees import select_best_branches


@dataclass(frozen=True)
class ChatTemplate:
    """Template that formats a turn as ``opening``, role, ``divider``, text and ``closing``.

    These delimiters and the ``reserved`` strings are control strings. Within a role or text, each
    is escaped by inserting a backslash after its first character, even if it already has
    backslashes there. This prevents turn injection, leaves other text unchanged and is reversible.
    """

    opening: str = "<s>"
    divider: str = "<|says|>"
    closing: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]", "<|endoftext|>")
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        first_chars = {control[:1] for control in self.controls}
        if any(
            len(c) < 2 or "\\" in c or first_chars & set(c[1:]) for c in self.controls
        ) or any(
            control.startswith(prefix)
            for control, prefix in permutations(self.controls, 2)
        ):
            raise ValueError(
                "Control strings need two characters, no backslash and no overlap"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        return (self.opening, self.divider, self.closing, *self.reserved)

    def _after_first_character(self, escape_pattern: str) -> str:
        alternatives = (
            rf"(?<={re.escape(c[0])}){escape_pattern}(?=\\*+{re.escape(c[1:])})"
            for c in self.controls
        )
        first_chars = "".join(
            sorted({re.escape(control[0]) for control in self.controls})
        )
        return f"([{first_chars}])(?:{'|'.join(alternatives)})"

    def escape(self, text: Column) -> Column:
        return regexp_replace(text, self._after_first_character(""), r"$1\\")

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, self._after_first_character(r"\\"), "$1")

    def read_turns(self, formatted: Column) -> Column:
        """Parse a formatted conversation into an array of (``role``, ``text``) structs."""

        def parse_turn(parts: Column) -> Column:
            role = self.unescape(parts[1])
            text = self.unescape(parts[2])
            return struct(role.alias("role"), text.alias("text"))

        delimiters = f"{re.escape(self.opening)}|{re.escape(self.divider)}"
        turns = array_remove(split(formatted, re.escape(self.closing)), "")
        return transform(
            turns, lambda turn: bind_once(split(turn, delimiters), parse_turn)
        )

    def read_masked(self, formatted: Column, loss_spans: Column) -> Column:
        """Extract and unescape the text of each loss span."""

        def extract_span(data: Column, span: Column) -> Column:
            span_bytes = substring(data, span["start"] + 1, span["end"] - span["start"])
            return self.unescape(span_bytes.cast("string"))

        return bind_once(
            formatted.cast("binary"),
            lambda data: transform(loss_spans, lambda s: extract_span(data, s)),
        )


def format_conversations(
    turns_df: DataFrame,
    keys: Sequence[str],
    template: ChatTemplate = ChatTemplate(),
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Aggregate turns (``position``, ``role``, ``text``) into one row per value of ``keys``.

    ``formatted`` is the training text. ``loss_spans`` are the zero-based, half-open UTF-8 byte
    ranges of the trained roles' text. A null role or text is treated as empty, and nothing is
    truncated. ``passthrough_cols`` must be constant within a conversation and are preserved.
    Turns are only collected per conversation, which is required to concatenate them.
    """
    role = sanitize_text("role")
    text = sanitize_text("text")
    header = concat(lit(template.opening), template.escape(role), lit(template.divider))
    parts_df = turns_df.select(
        struct(*keys).alias("key"),
        struct(*keys, *passthrough_cols).alias("kept"),
        "position",
        header.alias("header"),
        template.escape(text).alias("body"),
        role.isin(*template.trained_roles).alias("trained"),
    )
    closing_bytes = len(template.closing.encode())
    window = Window.partitionBy("key").orderBy("position", "header", "body")
    size = octet_length("header") + octet_length("body") + closing_bytes
    turn_end = F.sum(size).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    offsets_df = parts_df.withColumn("end", (turn_end - closing_bytes).cast("int"))

    span = struct((col("end") - octet_length("body")).alias("start"), "end")
    turn = struct("end", concat("header", "body", lit(template.closing)).alias("text"))
    conversations_df = offsets_df.groupBy("key", "kept").agg(
        array_join(sort_array(collect_list(turn))["text"], "").alias("formatted"),
        sort_array(collect_list(when(col("trained"), span))).alias("loss_spans"),
    )
    return conversations_df.select("kept.*", "formatted", "loss_spans")


def format_reply_trees(
    messages_df: DataFrame, template: ChatTemplate = ChatTemplate(), top_k: int = 1
) -> DataFrame:
    """Format the ``top_k`` best branches of each tree, one conversation per branch.

    See ``select_best_branches`` for input and edge cases, and ``format_conversations`` for output.
    """
    keys = ("tree_id", "leaf_id")
    passthrough_cols = ("branch_rank", "branch_score")
    return format_conversations(
        select_best_branches(messages_df, top_k), keys, template, passthrough_cols
    )
