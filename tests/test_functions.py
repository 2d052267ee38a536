"""Tests for column expressions, using synthetic and deliberately malformed input."""

import random
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType

from chargelens.functions import formatting, legacy_names
from chargelens.functions.cleaning import clean_number, clean_text, is_malformed
from chargelens.functions.numbers import round_half_away
from tests.builders import table

INPUT_COLUMN = "cell"


def evaluate_expression(spark, expression, values, data_type="string") -> dict:
    df = table(spark, [(value,) for value in values], f"{INPUT_COLUMN} {data_type}")
    return dict(df.select(INPUT_COLUMN, expression).collect())


def test_clean_text_trims_only_spaces(spark):
    expected = {
        " x ": "x",
        "  ": None,
        "": None,
        None: None,
        "\tx": "\tx",
        "\xa0x ": "\xa0x",
    }
    assert evaluate_expression(spark, clean_text(INPUT_COLUMN), expected) == expected


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_clean_number_parses_only_finite_decimals(spark, configure, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    valid = {
        " 1,234.50 ": 1234.5,
        "1.25E+02": 125,
        "+12": 12,
        "0012": 12,
        "-.5": -0.5,
        "5.": 5,
    }
    valid |= {"1e308": 1e308, "1e-999": 0, ",7,": 7}
    invalid = [
        "",
        "$5",
        "(5)",
        "NaN",
        "-Infinity",
        "+inf",
        "1e999",
        "9" * 400,
        "1.2.3",
        "1d",
        "2F",
    ]
    invalid += [
        "0x1p3",
        "0X1P3",
        "\t5",
        "5\t",
        "5\n",
        "1 000",
        "5 ,",
        "١٢",
        "-",
        ".",
        "1e",
        ",",
        None,
    ]
    expected = valid | dict.fromkeys(invalid)
    assert (
        evaluate_expression(spark, clean_number(INPUT_COLUMN, DoubleType()), expected)
        == expected
    )


def test_clean_number_matches_python_float(spark):
    rng = random.Random(5)
    values = {
        "".join(rng.choices("0159.+-eE", k=rng.randint(1, 6))) for _ in range(5000)
    }

    def parse_finite_float(value):
        try:
            return float(value) if abs(float(value)) < float("inf") else None
        except ValueError:
            return None

    expected = {value: parse_finite_float(value) for value in values}
    assert (
        evaluate_expression(spark, clean_number(INPUT_COLUMN, DoubleType()), values)
        == expected
    )


def test_integer_parsing_requires_digits_within_int32_range(spark):
    expected = {"1,200": 1200, "+0012": 12, "-2147483648": -(2**31), "0" * 30 + "7": 7}
    expected |= dict.fromkeys(["12.0", "<11", "2147483648", "1e2", "\t1", "+"])
    assert (
        evaluate_expression(spark, clean_number(INPUT_COLUMN, IntegerType()), expected)
        == expected
    )


def test_strict_parsing_allows_blanks_and_rejects_malformed_values(spark):
    strict_expr = clean_number(INPUT_COLUMN, DoubleType(), strict=True)
    assert evaluate_expression(spark, strict_expr, [" ", None, "5"]) == {
        " ": None,
        None: None,
        "5": 5,
    }
    with pytest.raises(SparkRuntimeException, match="Not a readable double: NaN"):
        evaluate_expression(spark, strict_expr, ["5", "NaN"])


def test_null_and_blank_values_are_not_malformed(spark):
    expected = {
        None: False,
        " ": False,
        "0": False,
        "-3": False,
        ",": True,
        "N/A": True,
    }
    assert (
        evaluate_expression(spark, is_malformed(INPUT_COLUMN, DoubleType()), expected)
        == expected
    )


def test_rounds_half_away_from_zero_despite_floating_point_error(spark):
    expected = {
        1.005: 1.01,
        -1.005: -1.01,
        2.6749999999999994: 2.68,
        2.67499: 2.67,
        0.125: 0.13,
    }
    expected |= {1e300: 1e300, 123456789012.125: 123456789012.13, None: None}
    assert (
        evaluate_expression(
            spark, round_half_away(F.col(INPUT_COLUMN), 2), expected, "double"
        )
        == expected
    )


def test_rounding_matches_decimal_arithmetic(spark):
    rng = random.Random(6)
    decimals = [Decimal(rng.randint(-(10**9), 10**9)) / 10**5 for _ in range(5000)]
    expected = {
        float(n): float(n.quantize(Decimal("0.0001"), ROUND_HALF_UP)) for n in decimals
    }
    assert (
        evaluate_expression(
            spark, round_half_away(F.col(INPUT_COLUMN), 4), expected, "double"
        )
        == expected
    )


def test_latin1_preserves_length_and_counts_only_unencodable_chars(spark):
    text_and_count = F.struct(
        formatting.to_latin1(INPUT_COLUMN),
        formatting.count_unencodable_chars(INPUT_COLUMN),
    )
    expected = {
        "é—–’“”‘€😀": ('é--\'""???', 3),
        " why? ": (" why? ", 0),
        None: (None, 0),
    }
    expected["e\u0301"] = ("e?", 1)
    assert evaluate_expression(spark, text_and_count, expected) == expected


def test_thousands_separators_apply_to_amounts_but_not_ratios(spark):
    amount_and_ratio = F.struct(
        formatting.format_dollars(INPUT_COLUMN),
        formatting.format_ratio(F.col(INPUT_COLUMN)),
    )
    expected = {1234.5: ("$1,234.50", "1234.50x"), 0.0: ("$0.00", "0.00x")}
    assert evaluate_expression(spark, amount_and_ratio, expected, "double") == expected


def test_legacy_names_are_replaced_as_whole_words_only(spark):
    near_misses = [
        "Rndrng_Npi2",
        "rndrng_npi",
        "old_Rndrng_Npi",
        "éRndrng_Npi",
        "𝐀Rndrng_Npi",
    ]
    near_misses += ["Rndrng_Npi𝐀", "Rndrng_Npi٢", "", None]
    expected = {text: text for text in near_misses} | {
        "Rndrng_Prvdr_Crdntls": "Rndrg_Prvdr_Crdntl",
        '[Rndrng_Npi],\n"Rndrng_Npi" --😀Rndrng_Prvdr_Zip5': '[Rndrg_Npi],\n"Rndrg_Npi" --😀Rndrg_Prvdr_Zip5',
        "Rndrng_Npi Rndrng_Npi": "Rndrg_Npi Rndrg_Npi",
    }
    replace_expr = legacy_names.replace_legacy_names(F.col(INPUT_COLUMN))
    assert evaluate_expression(spark, replace_expr, expected) == expected
    assert evaluate_expression(spark, replace_expr, expected.values()) == {
        text: text for text in expected.values()
    }


def test_legacy_mentions_ignores_prefix_matches(spark):
    expected = {"t.Rndrng_Prvdr_Crdntls": ["Rndrng_Prvdr_Crdntls"], None: []}
    assert (
        evaluate_expression(spark, legacy_names.legacy_mentions(INPUT_COLUMN), expected)
        == expected
    )
