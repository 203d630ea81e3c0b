from datetime import date

import pytest
from pyspark.sql.functions import avg, col, corr, struct, timestamp_micros, var_pop

from cartilha.functions.codes import (
    decode,
    decode_prefix,
    code_to_string,
    format_place_label,
)
from cartilha.functions.hashing import fingerprint, uniform
from cartilha.functions.numbers import any_flag, bin_index, bin_label, weighted_rate
from cartilha.functions.periods import prior_edition, to_utc_date
from cartilha.session import create_local_df


def evaluate_expression(spark, expression, schema, rows):
    rows = [row if isinstance(row, tuple) else (row,) for row in rows]
    return [
        row[0]
        for row in create_local_df(spark, rows, schema).select(expression).collect()
    ]


def test_decode_returns_null_without_exact_match(spark):
    by_full_code = decode(col("x"), {"35": "SP"})
    assert evaluate_expression(
        spark, by_full_code, "x string", ["35", "35 ", "3", None]
    ) == ["SP", None, None, None]
    by_prefix = decode_prefix(col("x"), 1, {"3": "Sudeste"})
    assert evaluate_expression(
        spark, by_prefix, "x string", ["3500001", "9900001"]
    ) == ["Sudeste", None]


def test_numeric_codes_convert_to_digit_strings(spark):
    codes = [3550308.0, 12345678.0]
    assert evaluate_expression(spark, code_to_string(col("x")), "x double", codes) == [
        "3550308",
        "12345678",
    ]


def test_place_label_requires_name_and_state(spark):
    label = format_place_label(col("a"), col("b"))
    rows = [(" Vila ", "SP"), ("Vila", None)]
    assert evaluate_expression(spark, label, "a string, b string", rows) == [
        " Vila  (SP)",
        None,
    ]


def test_any_flag_treats_null_as_zero(spark):
    rows = [(None, None), (None, 1), (0, 0)]
    assert evaluate_expression(
        spark, any_flag(col("a"), col("b")), "a int, b int", rows
    ) == [0, 1, 0]


def test_bins_are_right_closed(spark):
    label = bin_label(col("x"), (-0.01, 0.25, 0.75, 1.0), "abc")
    values = [0.0, 0.25, 0.26, 0.75, 1.0, 1.1, -0.01, None]
    assert evaluate_expression(spark, label, "x double", values) == [
        *"aabbc",
        None,
        None,
        None,
    ]


def test_duplicate_edges_produce_empty_bin(spark):
    assert evaluate_expression(
        spark, bin_index(col("x"), [1, 1, 2]), "x int", [1, 2, None]
    ) == [0, 2, None]


def test_bin_label_rejects_mismatched_label_and_edge_counts(spark):
    with pytest.raises(ValueError, match="one more edge"):
        bin_label(col("x"), (0, 1), "ab")


@pytest.mark.parametrize(
    ("rows", "rate"),
    [
        ([(True, 3.0), (False, 1.0), (True, None)], 0.75),
        ([(False, 1.0)], 0.0),
        ([(True, 0.0), (True, None)], None),
    ],
)
def test_weighted_rate_ignores_null_weights(spark, rows, rate):
    expression = weighted_rate(col("y"), col("w"))
    assert evaluate_expression(spark, expression, "y boolean, w double", rows) == [rate]


def test_prior_edition_is_strictly_earlier(spark):
    edition = prior_edition(col("x"), [2021, 2023])
    assert evaluate_expression(spark, edition, "x bigint", range(2021, 2026)) == [
        None,
        2021,
        2021,
        2023,
        2023,
    ]


def test_utc_date_ignores_session_time_zone(spark):
    utc_date = to_utc_date(timestamp_micros("x"))
    dates = evaluate_expression(spark, utc_date, "x bigint", [-1, 0, 86_399_999_999])
    assert dates == [date(1969, 12, 31), date(1970, 1, 1), date(1970, 1, 1)]


def test_fingerprint_distinguishes_null_positions(spark):
    rows = [(None, 1), (1, None), (None, None), (1, 1)]
    assert (
        len(
            set(
                evaluate_expression(
                    spark, struct(*fingerprint(["a", "b"])), "a int, b int", rows
                )
            )
        )
        == 4
    )


def test_uniform_has_expected_moments_and_is_uncorrelated_across_seeds(spark):
    samples_df = spark.range(100_000).select(
        uniform(1, "id").alias("a"), uniform(2, "id").alias("b")
    )
    mean, variance, correlation = samples_df.agg(
        avg("a"), var_pop("a"), corr("a", "b")
    ).first()
    assert (mean, variance, correlation) == pytest.approx((1 / 2, 1 / 12, 0), abs=0.01)
