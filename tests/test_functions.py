"""Test column functions on edge cases. The malformed numbers are synthetic test data."""

import ast
import math
import random

import pytest
from pyspark.sql.functions import col, map_entries
from pyspark.sql.types import DataType

from assaylake.functions import numbers, rendering, scores, structures, text
from assaylake.functions.potency import potency_band
from tests.builders import make_df

SCORE_LIST = "array<struct<id: string, score: double>>"


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def apply(request, spark, configure):
    """Apply a column function to a list of values."""
    configure("spark.sql.ansi.enabled", request.param)

    def run(function, inputs, data_type="string") -> list:
        df = make_df(spark, [(value,) for value in inputs], f"value {data_type}")
        return [row[0] for row in df.select(function(col("value"))).collect()]

    return run


def assert_cases(apply, function, cases: dict, data_type: str = "string") -> None:
    assert dict(zip(cases, apply(function, list(cases), data_type))) == cases


def test_scrubbed_number_keeps_only_digits_and_dots(apply):
    cases = {
        ">30": 30,
        "12 nM": 12,
        "-5.2": 5.2,
        "1e-05": 105,
        ".5": 0.5,
        "7.": 7,
        "1,250": 1250,
    }
    assert_cases(
        apply,
        numbers.scrubbed_number,
        cases | dict.fromkeys(["1.2.3", ".", "NaN", "１２", "", None]),
    )


def test_strict_number_respects_signs_and_exponents(apply):
    cases = {
        ">30": 30,
        "<= 2.4e-05": 2.4e-05,
        "12 nM": 12,
        "-5.2": -5.2,
        "1.5E+3": 1500,
        "5e": 5,
    }
    assert_cases(
        apply,
        numbers.strict_number,
        cases | dict.fromkeys(["7.", "1,250", "5-10", "5\n", "NaN", "", None]),
    )


def test_plain_number_rejects_surrounding_characters(apply):
    cases = {"5": 5, "-.5e1": -5, "+3": 3}
    assert_cases(
        apply,
        numbers.plain_number,
        cases | dict.fromkeys([">30", "7.", " 5 ", "5\n", "5d", "Infinity", None]),
    )


def test_to_year_truncates_to_integer(apply):
    cases = {"2013": 2013, "2013.0": 2013, "2013.7": 2013, " 2016 ": 2016, "-3": -3}
    assert_cases(
        apply,
        numbers.to_year,
        cases | dict.fromkeys(["2e3", "2008/09", ".5", "99999999999", "", None]),
    )


@pytest.mark.parametrize("digits", [3, 4])
def test_round_half_even_matches_python_at_and_near_ties(apply, digits):
    ties = [(2 * step + 1) / (2 * 10**digits) for step in range(10**digits)]
    inputs = [
        value
        for tie in ties
        for value in (tie, math.nextafter(tie, 0), math.nextafter(tie, 1))
    ]
    inputs += [-0.0005, 1234.5675, 0.0, 1.0]
    rounded = apply(
        lambda value: numbers.round_half_even(value, digits), inputs, "double"
    )
    assert rounded == [round(value, digits) for value in inputs]


def test_potency_band_lower_bounds_are_inclusive(apply):
    assert_cases(
        apply,
        potency_band,
        {4.99: "Baja", 5.0: "Media", 6.99: "Media", 7.0: "Muy Alta", None: "Baja"},
        "double",
    )


def test_fill_blank_replaces_only_null_and_empty_strings(apply):
    assert_cases(
        apply,
        lambda value: text.fill_blank(value, "?"),
        {None: "?", "": "?", " ": " ", "Done": "Done"},
    )


def test_extracts_label_from_raw_file_name(apply):
    cases = {"raw_ache_b1.csv": "ache", "raw_il_6_b1.csv": "il_6"}
    invalid_names = [
        "raw_ache.csv",
        "raw_ache_b1.csv.bak",
        "xraw_ache_b1.csv",
        "raw_ache_b1.csv\n",
    ]
    assert_cases(apply, text.raw_file_label, cases | dict.fromkeys(invalid_names))


def test_duplicate_score_ids_keep_last_value_and_first_seen_order(apply):
    entries = [("b", 0.1), ("a", 0.2), (None, 0.9), None, ("b", 0.3)]
    assert apply(
        lambda value: map_entries(scores.scores_to_map(value)),
        [entries, [], None],
        SCORE_LIST,
    ) == [
        [("b", 0.3), ("a", 0.2)],
        [],
        None,
    ]
    inputs = [entries, [("b", 0.5), ("b", None)], [("a", 0.5)], [], None]
    assert apply(
        lambda value: scores.score_or_zero(value, "b"), inputs, SCORE_LIST
    ) == [0.3, 0, 0, 0, 0]


def test_first_class_distinguishes_null_label_from_missing_class(apply):
    inputs = [None, [], [("X",), ("Y",)], [(None,)]]
    assert apply(scores.first_class, inputs, "array<struct<label: string>>") == [
        "Unknown",
        "Unknown",
        "X",
        None,
    ]


@pytest.mark.parametrize(
    ("data_type", "value"),
    [
        ("array<string>", ["B", "A", None]),
        ("array<string>", []),
        (
            "map<string, double>",
            {
                "b": 0.5,
                "a": None,
                "c": 0.0005,
                "d": 1.5e-07,
                "e": -1e-12,
                "f": 0.000125,
            },
        ),
        ("struct<bei: string, lle: string>", {"bei": "9.10", "lle": None}),
    ],
)
def test_render_nested_matches_python_str(apply, data_type, value):
    parsed_type = DataType.fromDDL(data_type)
    assert apply(
        lambda column: rendering.render_nested(column, parsed_type),
        [value, None],
        data_type,
    ) == [str(value), None]


def test_rendered_scores_round_trip_exactly(apply):
    rng = random.Random(0)
    inputs = [rng.random() * 10 ** -rng.randrange(14) for _ in range(500)]
    array_type = DataType.fromDDL("array<double>")
    [rendered] = apply(
        lambda column: rendering.render_nested(column, array_type),
        [inputs],
        "array<double>",
    )
    assert ast.literal_eval(rendered) == inputs


def test_rendered_structs_are_parsed_field_by_field(apply):
    cases = {
        "{'le': '0.25', 'lle': '-3.76'}": ("0.25", "-3.76"),
        "{'lle': '1,5', 'le': None}": (None, "1,5"),
        "{'le': 0.25, 'lle': 3}": ("0.25", "3"),
        "junk": (None, None),
        None: None,
    }
    assert_cases(
        apply,
        lambda value: rendering.parse_rendered_struct(value, ["le", "lle"]),
        cases,
    )


def test_fragments_are_distinct_and_counted_in_code_points(apply):
    cases = {
        "CCCCCO": ["CCCC", "CCCO"],
        "C😀\nCO": ["C😀\nC", "😀\nCO"],
        "😀CC": [],
        None: None,
    }
    assert_cases(apply, structures.fragments, cases)
