"""Detect licence notices by sentence matching.

Each text is converted to a sequence of sentence ids, and ordered rules map that sequence to
licences. See German, Manabe and Inoue, 2010, "A sentence-matching method for automatic license
identification of source code files". Uses only column expressions and requires no shuffle.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    coalesce,
    col,
    concat_ws,
    explode,
    get,
    lit,
    lower,
    regexp_extract_all,
    regexp_instr,
    regexp_replace,
    replace,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
)

from cartilha.functions.codes import decode
from cartilha.llm.batches import sanitize_text
from cartilha.llm.expressions import bind_once
from cartilha.llm.licence_rules import CATEGORIES, LICENCE_KEYWORDS, RULES, SENTENCES

# Split on punctuation followed by whitespace (except in "v. 2") or on a blank line.
# Other line breaks are treated as line wrapping.
_SENTENCE_END = r"[.!?](?<!\bv\.)\s|\n[ \t\r]*+\n"
_UNKNOWN = "?"
# Clause numbers and abbreviations create spurious sentences, so a rule may skip a few unknown ones.
_GAP = r"(?: \?){0,3} "
# "All rights reserved" just before a licence is part of its copyright line, so it is ignored.
_RESERVATION_BEFORE_LICENCE = (
    rf"<All-Rights-Reserved>(?=(?: copyright)*+{_GAP}<(?!All-))"
)


def scan_licences(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Scan the full text of each document for licence notices and add the results as columns.

    ``licence_sentences`` lists the matched sentence ids in order, ``licences`` lists the distinct
    licences in order of appearance, and ``licence_category`` is their most restrictive category,
    or ``none``. Matching ignores case, punctuation, comment markers and line wrapping. Passing or
    negated mentions of a licence do not count as notices.

    Null and empty texts have no licence. Rows are processed independently, including duplicates,
    and empty input gives empty output. Other columns are preserved unless an output column has the
    same name.
    """
    # A generator is evaluated once per row, however many columns are selected from it.
    scan = explode(
        array(
            bind_once(
                bind_once(lower(sanitize_text(text_col)), _sentence_id_sequence),
                _extract_licences,
            )
        )
    )
    output_names = ("licence_sentences", "licences", "licence_category")
    output_columns = {name: col("_scan")[name] for name in output_names}
    return docs.withColumn("_scan", scan).withColumns(output_columns).drop("_scan")


def _has_licence_keyword(text: Column) -> Column:
    return reduce(or_, map(text.contains, LICENCE_KEYWORDS))


def _sentence_id_sequence(text: Column) -> Column:
    """Convert lower-case text to a string of sentence ids, each surrounded by spaces."""
    sentences = when(_has_licence_keyword(text), split(text, _SENTENCE_END))
    sentence_ids = transform(
        sentences,
        lambda sentence: when(
            _has_licence_keyword(sentence),
            bind_once(_normalise_sentence(sentence), _match_known_sentences),
        ).otherwise(_UNKNOWN),
    )
    return concat_ws(" ", lit(""), sentence_ids, lit(""))


def _normalise_sentence(sentence: Column) -> Column:
    words = trim(regexp_replace(sentence, r"[^\p{L}\p{N}]+", " "))
    return replace(words, lit("licenc"), lit("licens"))


def _match_known_sentences(sentence: Column) -> Column:
    """Return the ids of all matching patterns, in order of position.

    One sentence can match several patterns because notices often omit full stops.
    """
    positions = [
        struct(
            regexp_instr(sentence, lit(rf"\b(?:{pattern})\b")).alias("at"),
            lit(sentence_id),
        )
        for sentence_id, pattern in SENTENCES.items()
    ]
    matches = sort_array(
        F.filter(array(*positions), lambda position: position["at"] > 0)
    )
    return regexp_replace(array_join(matches["col2"], " "), "^$", _UNKNOWN)


def _extract_licences(sequence: Column) -> Column:
    tagged = sequence
    for licence, _, sentence_ids in RULES:
        tagged = regexp_replace(
            tagged, f"(?<= ){_GAP.join(sentence_ids)}(?= )", f"<{licence}>"
        )
    tagged = regexp_replace(tagged, _RESERVATION_BEFORE_LICENCE, "")
    strictness = {licence: CATEGORIES.index(category) for licence, category, _ in RULES}

    def build_result(licences: Column) -> Column:
        strictest = array_max(
            transform(licences, lambda name: decode(name, strictness))
        )
        category = coalesce(get(lit(list(CATEGORIES)), strictest), lit("none"))
        return struct(
            regexp_extract_all(sequence, lit(r"\w+"), 0).alias("licence_sentences"),
            licences.alias("licences"),
            category.alias("licence_category"),
        )

    return bind_once(
        array_distinct(regexp_extract_all(tagged, lit("<([^>]+)>"), 1)), build_result
    )
