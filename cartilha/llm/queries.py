"""Queries that run each operator on a full source table with production settings.

Long outputs are reduced to SHA-256 digests, so that two runs can be compared cheaply.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    concat,
    crc32,
    length,
    lit,
    sha2,
    sort_array,
    transform,
)

from cartilha.llm import bpe
from cartilha.llm.chat_template import ChatTemplate, format_reply_trees
from cartilha.llm.decontamination import find_contamination
from cartilha.llm.languages import identify_languages, fit_language_model
from cartilha.llm.licences import scan_licences
from cartilha.llm.main_text import extract_main_text
from cartilha.llm.near_duplicates import cluster_near_duplicates
from cartilha.llm.repetition import judge_repetition
from cartilha.llm.reply_trees import turns_to_reply_trees
from cartilha.llm.tables import read_table
from cartilha.llm.token_counts import count_tokens, find_sections


def _read_documents(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "documents").select("doc_id", "text")


def _digest(values: Column, separator: str = "") -> Column:
    return sha2(array_join(values, separator), 256)


def token_round_trips(spark: SparkSession, source: str) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and decoded text."""
    tokenizer = bpe.build_tokenizer(bpe.read_ranks())
    return bpe.encode_and_decode(_read_documents(spark, source), tokenizer).select(
        "doc_id",
        "n_tokens",
        _digest(col("token_ids").cast("array<string>"), ",").alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_overlap(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's benchmark overlap and a digest of the matched item ids."""
    overlap = find_contamination(
        _read_documents(spark, source), read_table(spark, source, "benchmark")
    )
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        array_size("item_ids").cast("long").alias("n_items"),
        _digest(sort_array(col("item_ids").cast("array<string>")), ",").alias(
            "items_sha256"
        ),
        "contaminated",
    )


def document_clusters(spark: SparkSession, source: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return cluster_near_duplicates(_read_documents(spark, source))


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Identify each document's languages, holding out a quarter of the corpus from training."""
    is_held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    docs = read_table(spark, source, "documents").select(
        "doc_id", is_held_out.eqNullSafe(True).alias("held_out"), "text", "lang"
    )
    model = fit_language_model(docs.filter(~col("held_out")))
    return identify_languages(docs.drop("lang"), model).drop("text")


def document_repetition(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the quality filter."""
    return judge_repetition(_read_documents(spark, source)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "repeat_chars", "longest_repeat"),
    )


def document_licences(spark: SparkSession, source: str) -> DataFrame:
    """Detect the licences declared in each document."""
    return scan_licences(_read_documents(spark, source)).drop("text")


def page_articles(spark: SparkSession, source: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = read_table(spark, source, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).drop("html")


def section_token_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count the tokens in each document, its lead section and each of its paragraphs."""
    tokenizer = bpe.build_tokenizer(bpe.read_ranks())
    return count_tokens(find_sections(_read_documents(spark, source)), tokenizer).drop(
        "text", "sections"
    )


def conversation_digests(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format each conversation, parse it back, and hash its turns and the text in its loss spans."""
    formatted = col("formatted")
    parsed = format_reply_trees(turns_to_reply_trees(turns), template).select(
        col("tree_id").alias("conv_id"),
        template.read_turns(formatted).alias("turns"),
        array_join(template.read_masked(formatted, col("loss_spans")), "").alias(
            "masked"
        ),
        length(formatted).cast("long").alias("formatted_chars"),
    )
    lines = transform("turns", lambda t: concat(t.role, lit("\n"), t.text, lit("\n")))
    return parsed.select(
        "conv_id",
        array_size("turns").cast("long").alias("n_turns"),
        _digest(lines).alias("turns_sha256"),
        length("masked").cast("long").alias("loss_chars"),
        sha2("masked", 256).alias("loss_sha256"),
        "formatted_chars",
    )
