"""Synthetic texts and shared helpers for the text operator tests."""

import random
from pathlib import Path

import duckdb
import pyarrow.parquet as pq

from cartilha.llm.tables import SCHEMAS
from cartilha.session import create_local_df
from tests.support import get_physical_plan

# Covers null/empty text, no words, unusual whitespace, diacritics, surrogate pairs, control codes.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "!!! ??? 123",
    "naïve café ÉCOLE İstanbul é a b c\x1cd\x85e",
    "日本語のテキスト 🙂🙂 𝐀𝐁 עברית",
    "it's we'll THEY'RE <|endoftext|> <unk> ▁ \x00\x7f  \n\n  end ",
]


def prose(seed, num_words):
    """Generate random words that share no 5-gram with the output of another seed."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghijklmnop", k=rng.randint(3, 7)))
        for _ in range(num_words)
    ]


def documents(spark, texts):
    return create_local_df(spark, enumerate(texts), "doc_id long, text string")


def collect_sorted_by_id(df, key="doc_id"):
    """Collect rows as dictionaries, sorted by ``key``."""
    return df.toArrow().sort_by(key).to_pylist()


def read_sample_table(source, name):
    return pq.read_table(Path(source) / f"{name}.parquet").to_pylist()


def run_duckdb_query(sql, source):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(str(Path(source) / f"{name}.parquet")).create_view(
                name
            )
        return connection.sql(sql).to_arrow_table()


def assert_native_plans(plans, result_df):
    """Assert that no captured or result plan uses Python UDFs, Cartesian or nested loop joins."""
    for plan in (*plans, get_physical_plan(result_df)):
        for operator in ("Python", "InArrow", "InPandas", "Cartesian", "NestedLoop"):
            assert operator not in plan
