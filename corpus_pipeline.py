"""Build a tokenised training corpus from raw documents.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py SOURCE OUTPUT

SOURCE contains ``documents.parquet`` and ``benchmark.parquet``. Each stage writes a Parquet table
under OUTPUT, which the next stage reads. See ``cartilha.llm.stages`` for each stage's filtering
criteria.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from cartilha.llm import stages
from cartilha.session import build_session

STAGES = [
    ("language_id", stages.keep_identified_language),
    ("quality_rules", stages.keep_unrepetitive),
    ("near_dedup", stages.keep_one_per_class),
    ("decontamination", stages.keep_uncontaminated),
    ("byte_bpe", stages.tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Return the documents in ``sf_dir`` that pass every stage, with their token IDs."""
    return stages.run_stages(spark, sf_dir, STAGES, output_dir)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate and tokenise documents."
    )
    parser.add_argument("source", help="folder of the input tables")
    parser.add_argument("output", help="folder for the table of each stage")
    arguments = parser.parse_args()
    run(build_session(), arguments.source, arguments.output)
