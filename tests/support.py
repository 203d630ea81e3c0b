"""Helpers to write small tables and to compare results."""

import csv
import math
import uuid
from datetime import datetime
from functools import cache
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from cartilha.sources.schemas import INPUT_SCHEMAS
from cartilha.statements import load_sql_statements


def append_input_file(source_dir, name, rows):
    """Append one Parquet file to an input table. Columns missing from a row are null."""
    table_dir = Path(source_dir) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = pa.Table.from_pylist(rows, to_arrow_schema(INPUT_SCHEMAS[name]))
    pq.write_table(arrow_table, table_dir / f"{uuid.uuid4().hex}.parquet")


def write_tables(source_dir, tables, files=1):
    for name, rows in tables.items():
        for part in range(files):
            append_input_file(source_dir, name, rows[part::files])
    return str(source_dir)


def write_predictions_as_source(predictions, source_dir, **other_tables):
    """Write predictions as ``scored_pupils`` so that the SQL statements can evaluate them."""
    scores_pdf = predictions.replace({np.nan: None}).rename(
        columns={"id_aluno": "id_escore"}
    )
    return write_tables(
        source_dir, {"scored_pupils": scores_pdf.to_dict("records"), **other_tables}
    )


def read_report(report_dir):
    """Read a CSV report's part files in order, without Spark."""
    rows = []
    for part in sorted(report_dir.glob("part-*.csv")):
        with part.open(newline="", encoding="utf-8") as csv_file:
            rows.extend(csv.DictReader(csv_file))
    return rows


@cache
def stated(name, source):
    """Run a job's reference SQL statement in DuckDB and return an Arrow table."""
    with duckdb.connect() as connection:
        for table in INPUT_SCHEMAS:
            path = Path(source) / f"{table}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(table)
        return connection.sql(load_sql_statements()[name]).to_arrow_table()


def collect_sorted_rows(table):
    """Collect the rows of a DataFrame or an Arrow table as tuples in a deterministic order."""
    table = table if isinstance(table, pa.Table) else table.toArrow()
    columns = (column.to_pylist() for column in table.columns)
    return sorted(zip(*columns, strict=True), key=_sort_key)


def _sort_key(row):
    """Sort by exact values first, so that floating-point noise cannot reorder rows."""
    exact_values = [value for value in row if not isinstance(value, float | list)]
    rounded_floats = [round(value, 6) for value in row if isinstance(value, float)]
    return [
        repr(v.timestamp() if isinstance(v, datetime) else v) for v in exact_values
    ], rounded_floats


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that rows match, ignoring order. ``expected`` is a table or a list of tuples."""
    actual = collect_sorted_rows(actual)
    expected = (
        sorted(expected, key=_sort_key)
        if isinstance(expected, list)
        else collect_sorted_rows(expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert actual_row == expected_row or _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} is not {expected_row}"


def _is_close(actual, expected, tolerance):
    if isinstance(actual, tuple | list) and isinstance(expected, tuple | list):
        return all(
            _is_close(*pair, tolerance) for pair in zip(actual, expected, strict=True)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
