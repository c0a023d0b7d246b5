from math import inf, nan

import pytest
from pyspark.sql import functions as F

from factorloom.functions.numbers import (
    finite_or_null,
    relative_change,
    rounded_percent,
    round_half_up,
)
from factorloom.functions.parsing import parse_date, parse_integer, parse_number
from factorloom.functions.rules import explode_matches, first_match
from factorloom.functions.text import normalise_text, issuer_id
from tests.comparison import assert_rows_equal
from tests.landing import create_dataframe


@pytest.mark.parametrize(
    ("parse", "readable", "unreadable"),
    [
        (
            parse_date,
            {"2024-02-29": "2024-02-29"},
            ["2023-02-29", "2024-01", "2024-1-02", "2024-01-02\n", "20240102"],
        ),
        (
            parse_integer,
            {"+7": 7, "-0": 0, str(2**63 - 1): 2**63 - 1},
            [str(2**63), "1.0", "1e3", "1,000", "٣"],
        ),
        (
            parse_number,
            {"1e2": 100.0, "-.5": -0.5, "+3.": 3.0},
            ["NaN", "inf", "1e999", "1d", "0x10", "1,5", "."],
        ),
        (
            issuer_id,
            {"000320": "320", "000": "0", "9" * 30: "9" * 30},
            ["32a", " 32", "-1"],
        ),
    ],
)
def test_parsers_accept_valid_text_and_return_null_otherwise(
    spark, parse, readable, unreadable
):
    expected = [*readable.items(), *((text, None) for text in [*unreadable, "", None])]
    text_df = create_dataframe(spark, "text string", [(text,) for text, _ in expected])
    assert_rows_equal(text_df.select("text", parse("text")), expected)


def test_normalise_text_trims_only_spaces_and_uppercases_accented_letters(spark):
    text_df = create_dataframe(spark, "text string", [("  énergie ",), ("\ta",)])
    assert_rows_equal(text_df.select(normalise_text("text")), [("ÉNERGIE",), ("\tA",)])


def test_non_finite_values_become_null(spark):
    numbers_df = create_dataframe(
        spark, "x double", [(0.0,), (nan,), (inf,), (-inf,), (None,)]
    )
    assert_rows_equal(numbers_df.select(finite_or_null("x")), [(0.0,), *[(None,)] * 4])


def test_relative_change_is_positive_for_smaller_loss_and_null_for_zero_base(spark):
    values_df = create_dataframe(
        spark, "now double, before double", [(-5.0, -10.0), (5.0, 0.0)]
    )
    assert_rows_equal(
        values_df.select(relative_change("now", "before")), [(0.5,), (None,)]
    )


def test_rounded_percent_rounds_half_up(spark):
    expected = [
        (1, 32, 3.13),
        (201, 20000, 1.01),
        (48, 101, 47.52),
        (0, 5, 0.0),
        (0, 0, None),
    ]
    counts_df = create_dataframe(spark, "part bigint, whole bigint", expected)
    assert_rows_equal(counts_df.select("*", rounded_percent("part", "whole")), expected)


def test_round_half_up_rounds_ties_away_from_zero_and_preserves_large_values(spark):
    numbers_df = create_dataframe(
        spark, "x double", [(0.125,), (-0.125,), (0.124,), (-0.001,), (1e300,), (None,)]
    )
    rounded = [
        str(value) for (value,) in numbers_df.select(round_half_up("x", 2)).collect()
    ]
    assert rounded == ["0.13", "-0.13", "0.12", "0.0", "1e+300", "None"]


def test_rules_treat_null_conditions_as_false(spark):
    rules = {"positive": "x > 0", "large": F.col("x") > 5}
    numbers_df = create_dataframe(spark, "x int", [(9,), (1,), (None,)])
    assert_rows_equal(
        numbers_df.select("x", first_match(rules, "other")),
        [(9, "positive"), (1, "positive"), (None, "other")],
    )
    assert_rows_equal(
        numbers_df.select("x", explode_matches(rules)),
        [(9, "positive"), (9, "large"), (1, "positive")],
    )
