"""Tests for each movie validation error message and the underlying rule model."""

from dataclasses import replace
from datetime import date

import pytest
from pyspark.errors import SparkRuntimeException

from loadgate import DatasetSpec, Field, Rule, SpecError, Validation
from loadgate.datasets import movies
from loadgate.operators.checks import convert_columns
from tests.builders import VALID_TYPED_ROW, deliveries, create_df, collect_sorted_tuples

RANK_ERROR = "Rank invalid (must be positive integer)"
YEAR_ERROR = "Year out of allowed range (1900-2030)"
RUNTIME_ERROR = "Runtime out of range 1–400 minutes"
RATING_ERROR = "Rating out of range 0–10"
VOTES_ERROR = "Votes must be non-negative"
REVENUE_ERROR = "Revenue must be non-negative"
METASCORE_ERROR = "Metascore out of range 0–100"

# Each case is (column, input values, expected strict error, expected lenient error).
VALIDATION_CASES = [
    ("title", ["x", " x "], "", ""),
    ("title", [None, "", "  "], "Missing Title", "Missing Title"),
    ("title", ["\t", "\xa0"], "Missing Title", ""),
    ("rank_num", ["1", "2147483647", "+7", "007", " 7 "], "", ""),
    ("rank_num", ["0", "-1", "-99999999999"], "Rank must be positive", RANK_ERROR),
    (
        "rank_num",
        [None, "", "abc", "1e2", "2147483648"],
        "Rank is not an integer",
        RANK_ERROR,
    ),
    ("rank_num", ["1_000", "\xa07"], "", RANK_ERROR),
    ("release_year", ["1900", "2030"], "", ""),
    (
        "release_year",
        ["1899", "2031", "9" * 30],
        "Year out of allowed range",
        YEAR_ERROR,
    ),
    ("release_year", [None, " ", "MMXVI"], "Year is not an integer", YEAR_ERROR),
    ("runtime_minutes", ["1", "400"], "", ""),
    ("runtime_minutes", ["0", "401"], RUNTIME_ERROR, RUNTIME_ERROR),
    ("runtime_minutes", [None, " "], "Missing Runtime", "Missing Runtime"),
    ("runtime_minutes", ["\t"], "Missing Runtime", RUNTIME_ERROR),
    ("runtime_minutes", ["128 min"], "Runtime is not an integer", RUNTIME_ERROR),
    ("rating", ["0", "10", "1e1", "7.", ".5", "-0"], "", ""),
    ("rating", ["-0.1", "11.0", "inf"], RATING_ERROR, RATING_ERROR),
    ("rating", [None, ""], "Missing Rating", "Missing Rating"),
    ("rating", ["good", ".", "7,4"], "Rating is not a number", RATING_ERROR),
    ("rating", ["7f", "7d"], "Rating is not a number", ""),
    ("rating", ["NaN"], "", RATING_ERROR),
    ("rating", ["10.0000001"], RATING_ERROR, ""),
    ("votes", ["0"], "", ""),
    ("votes", ["-1"], VOTES_ERROR, VOTES_ERROR),
    ("votes", [None], "Missing Votes", "Missing Votes"),
    ("votes", ["1,000", "0x10", "2147483648"], "Votes is not an integer", VOTES_ERROR),
    ("votes", ["-0.5", "."], "Votes is not an integer", ""),
    ("revenue_millions", ["0", "NaN", "inf", "1e39"], "", ""),
    ("revenue_millions", ["-0.01", "-inf"], REVENUE_ERROR, REVENUE_ERROR),
    ("revenue_millions", [None, ""], "Missing Revenue", "Missing Revenue"),
    ("revenue_millions", ["$5"], "Revenue is not a number", REVENUE_ERROR),
    ("metascore", ["0", "100"], "", ""),
    ("metascore", ["-1", "101"], METASCORE_ERROR, METASCORE_ERROR),
    ("metascore", [""], "Missing Metascore", "Missing Metascore"),
    ("metascore", ["76.0", "100.9"], "Metascore is not an integer", ""),
]


def collect_error_reasons(df, spec):
    return [
        reason
        for _, _, reason in collect_sorted_tuples(Validation(df, spec).verdicts("no"))
    ]


@pytest.mark.usefixtures("either_ansi_mode")
def test_error_messages_and_boundary_values_for_both_profiles(spark):
    cases = [
        ({column: value}, *messages)
        for column, inputs, *messages in VALIDATION_CASES
        for value in inputs
    ]
    df = deliveries(spark, *(overrides for overrides, _, _ in cases)).repartition(2)
    strict, lenient = movies.validate_both_profiles(df)
    actual = collect_sorted_tuples(
        lenient.rows.select("record_id", strict.error_reason, lenient.error_reason)
    )
    assert [
        (cases[record_id - 1][0], *messages) for record_id, *messages in actual
    ] == cases


def test_error_messages_follow_rule_order(spark):
    validation = movies.validate_deliveries(
        deliveries(spark, dict.fromkeys(movies.COLUMNS))
    )
    assert validation.rejected().first().error_reason == (
        "Missing Title; Rank is not an integer; Year is not an integer; Missing Runtime; "
        "Missing Rating; Missing Votes; Missing Revenue; Missing Metascore"
    )


def test_valid_rows_are_cast_according_to_profile(spark):
    df = deliveries(
        spark, {"title": " \tX ", "genre": None, "director": "", "rating": "8.5"}
    )
    base_row = VALID_TYPED_ROW | {"rating": 8.5}
    strict_df, lenient_df = (
        movies.validate_deliveries(df, profile).clean()
        for profile in ("strict", "lenient")
    )
    assert strict_df.first().asDict() == base_row | {
        "title": "X",
        "genre": "",
        "director": "",
    }
    assert lenient_df.first().asDict() == base_row | {
        "title": "\tX",
        "genre": None,
        "director": None,
    }
    assert [
        dict(valid_df.dtypes)["metascore"] for valid_df in (strict_df, lenient_df)
    ] == ["double", "int"]


def test_headers_match_exactly_and_allow_special_characters(spark):
    schema = "no int, `a.b` string, name string, error_reason string"
    df = create_df(spark, schema, [(1, "2", "x", "y")])
    columns = (Field("ab", "integer", header="a.b"), Field("n", header="Name"))
    spec = DatasetSpec("d", columns, (Rule("n"),))
    assert collect_error_reasons(df, spec) == ["Missing n"]


def test_typed_columns_without_rules_are_nullable_but_must_parse(spark):
    rows = [(1, " 2025-04-01", "true"), (2, "", None), (3, "April", "maybe")]
    df = create_df(spark, "no int, day string, flag string", rows)
    spec = DatasetSpec("d", (Field("day", "date"), Field("flag", "boolean")))
    assert collect_error_reasons(df, spec) == [
        "",
        "",
        "day is not a date; flag is not a boolean",
    ]
    assert collect_sorted_tuples(Validation(df, spec).clean()) == [
        (None, None),
        (date(2025, 4, 1), True),
    ]


@pytest.mark.usefixtures("either_ansi_mode")
def test_validates_already_typed_source_columns(spark):
    rows = [(1, 3.0, float("nan")), (2, 3.5, 0.0), (3, None, 0.08), (4, 1e12, 0.07)]
    df = create_df(spark, "no int, n double, tax double", rows)
    columns = (Field("n", "integer"), Field("tax", "number"))
    spec = DatasetSpec("d", columns, (Rule("n"), Rule("tax", above=0, maximum=0.07)))
    assert collect_error_reasons(df, spec) == [
        "",
        "n is not an integer; tax out of range",
        "Missing n; tax out of range",
        "n is not an integer",
    ]


def test_value_equal_to_fractional_bound_passes_as_float32(spark):
    df = create_df(spark, "no int, tax string", [(1, "0.07"), (2, "0.071")])
    spec = DatasetSpec("d", (Field("tax", "number"),), (Rule("tax", maximum=0.07),))
    assert collect_error_reasons(df, replace(spec, profile="lenient")) == [
        "",
        "tax out of range",
    ]


def test_convert_columns_returns_null_for_blanks_and_raises_on_malformed_values(spark):
    df = create_df(spark, "n string, x string", [(" 1_0 ", "1e1"), (" ", None)])
    column_types = {"n": "integer", "x": "number"}
    assert collect_sorted_tuples(convert_columns(df, column_types)) == [
        (None, None),
        (10, 10.0),
    ]
    with pytest.raises(SparkRuntimeException, match="x is not an integer: 1e1"):
        convert_columns(df, {"x": "integer"}).collect()


def test_spec_round_trips_through_yaml():
    assert (
        DatasetSpec.from_yaml(movies.LENIENT_MOVIES.to_yaml()) == movies.LENIENT_MOVIES
    )


@pytest.mark.parametrize(
    ("rest", "complaint"),
    [
        ("columns: []", "at least one column"),
        ("columns: [{name: a, type: blob}]", "unknown column type"),
        ("columns: [{name: a, typo: 1}]", "invalid Field"),
        ("columns: [{name: a}, {name: a}]", "more than one column"),
        ("columns: [{name: a}], rules: [{column: b}]", "unknown column"),
        ("columns: [{name: a}], rules: [{column: a, minimum: 1}]", "not numeric"),
        ("columns: [{name: a}], rules: [{column: a, minimum: x}]", "must be numbers"),
        (
            "columns: [{name: a}], rules: [{column: a, minimum: 2, maximum: 1}]",
            "no valid value",
        ),
        ("columns: [{name: a}], profile: lax", "unknown profile"),
        (
            "columns: [{name: a}], source: {path: p, format: xml}",
            "unknown source format",
        ),
    ],
)
def test_invalid_spec_raises_spec_error(rest, complaint):
    with pytest.raises(SpecError, match=complaint):
        DatasetSpec.from_yaml(f"{{name: d, {rest}}}")
