"""Pipeline stages that turn raw documents into token ids, and a runner that writes each result.

Every stage takes a session, the previous stage's output and the source directory. All but the last
are filters that preserve the input schema: operators receive only the columns they need, so the
columns they add cannot overwrite input columns. Empty input gives empty output.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from cartilha.llm import bpe
from cartilha.llm.batches import sanitize_text
from cartilha.llm.decontamination import drop_contaminated
from cartilha.llm.languages import identify_languages, fit_language_model
from cartilha.llm.near_duplicates import drop_near_duplicates
from cartilha.llm.repetition import judge_repetition
from cartilha.llm.tables import read_table
from cartilha.sources.workspace import Workspace

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

MIN_LANGUAGE_SHARE = 0.5


def keep_identified_language(
    spark: SparkSession, docs: DataFrame, source: str
) -> DataFrame:
    """Drop texts that are null, contain no letters or have no majority language.

    The model is trained on rows with a ``lang`` label and applied to all rows. If no row is
    labelled, the majority language check is skipped. Duplicate rows are preserved.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    has_majority = col("score") >= MIN_LANGUAGE_SHARE
    return _filter_documents(
        docs, lambda texts: identify_languages(texts, model), has_majority
    )


def keep_unrepetitive(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Drop texts that are null, too short or too repetitive. Duplicate rows are preserved."""
    return _filter_documents(docs, judge_repetition, col("kept"))


def keep_one_per_class(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each cluster of exact and near duplicates.

    Null and empty texts count as duplicates of each other. Rows that share an id are reduced to
    one, and all rows with a null id are kept.
    """
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Drop rows whose text overlaps the benchmark, regardless of id. Null texts are kept."""
    return drop_contaminated(docs, read_table(spark, source, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``round_trip`` (whether the ids decode to the text).

    All rows are kept. A null text has no tokens. Existing columns with these names are replaced.
    """
    tokenizer = bpe.build_tokenizer(bpe.read_ranks())
    decoded = bpe.encode_and_decode(docs, tokenizer, output="round_trip")
    is_lossless = col("round_trip") == sanitize_text("text").cast("binary")
    return decoded.withColumn("round_trip", is_lossless)


def _filter_documents(
    docs: DataFrame, annotate: Callable[[DataFrame], DataFrame], condition: Column
) -> DataFrame:
    return (
        annotate(docs.select("text", struct("*").alias("row")))
        .filter(condition)
        .select("row.*")
    )


def run_stages(
    spark: SparkSession,
    source: str,
    stages: Sequence[tuple[str, Stage]],
    output_dir: str | None = None,
) -> DataFrame:
    """Run the stages in order on the source documents, materialising each output for the next.

    Tables are written to ``output_dir``, which defaults to a new directory in shared storage.
    """
    workspace = Workspace(spark, output_dir)
    docs = read_table(spark, source, "documents")
    for name, stage in stages:
        docs = workspace.write_table(name, stage(spark, docs, source))
    return docs
