"""Test column expressions against Python's parsers on random edge-case strings."""

import csv
import io
import json
import random
from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import col, transform

from loadgate.functions import csv_text, json_text, numbers, text, times
from loadgate.functions.reasons import split_messages
from tests.builders import at, create_df, collect_sorted_tuples

NUMERIC_FRAGMENTS = [
    *"0123456789" * 3,
    *"+-._eEfd,x \t\n\xa0\u2003",
    "nan",
    "inf",
    "Infinity",
    "9" * 9,
]


def generate_random_strings(fragments, count, max_fragments):
    rng = random.Random(7)
    texts = {
        "".join(rng.choices(fragments, k=rng.randint(0, max_fragments)))
        for _ in range(count)
    }
    return sorted(texts)


def apply(spark, column_fn, cells):
    df = create_df(spark, "no int, cell string", enumerate(cells)).repartition(2)
    return [
        value
        for _, value in collect_sorted_tuples(df.select("no", column_fn(col("cell"))))
    ]


def parse_or_none(parse, cell):
    try:
        return parse(cell)
    except ValueError:
        return None


@pytest.mark.usefixtures("either_ansi_mode")
def test_strict_parsers_match_python(spark):
    cells = generate_random_strings(
        NUMERIC_FRAGMENTS, 20_000, 4
    ) + generate_random_strings([*"019_.e-"], 5_000, 8)
    assert apply(spark, numbers.strict_integer, cells) == [
        parse_or_none(int, cell) for cell in cells
    ]
    floats = apply(spark, numbers.strict_number, cells)
    assert list(map(repr, floats)) == [
        repr(parse_or_none(float, cell)) for cell in cells
    ]


def test_lenient_parsers_match_non_ansi_casts(spark):
    cells = generate_random_strings(
        [*NUMERIC_FRAGMENTS, "\x00", "\x7f", "0x1p"], 20_000, 5
    )
    non_ansi_session = spark.newSession()
    non_ansi_session.conf.set("spark.sql.ansi.enabled", "false")
    for parse, data_type in (
        (numbers.lenient_integer, "int"),
        (numbers.lenient_number, "float"),
    ):
        expected = apply(
            non_ansi_session,
            lambda cell, data_type=data_type: cell.cast(data_type),
            cells,
        )
        assert list(map(repr, apply(spark, parse, cells))) == list(map(repr, expected))


def test_strict_integers_have_at_most_38_ascii_digits(spark):
    cells = [
        "9" * 38,
        "9" * 39,
        "-" + "1_" * 37 + "1",
        "٧",
        "\x1c7\x1f",
        "1" * 100_000,
        None,
    ]
    expected = [10**38 - 1, None, -int("1" * 38), None, 7, None, None]
    assert apply(spark, numbers.strict_integer, cells) == expected


def test_strict_parsers_ignore_same_whitespace_as_strip(spark):
    padding = [chr(code) for code in range(0x3100) if not chr(code).isprintable()] + [
        " "
    ]
    actual = apply(
        spark, numbers.strict_integer, [f"{char}7{char}" for char in padding]
    )
    assert actual == [7 if char.isspace() else None for char in padding]


def test_strip_and_is_blank_match_python(spark):
    cells = generate_random_strings(
        [*text.WHITE_SPACE, *"a~!à…\u200b\x00\x7f🎬"], 5_000, 4
    )
    assert apply(spark, text.strip, cells) == [cell.strip() for cell in cells]
    assert apply(spark, text.is_blank, [*cells, None]) == [
        not c.strip() for c in cells
    ] + [True]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_csv_text_round_trip_preserves_cells(spark, line_end):
    rng = random.Random(3)
    cells = generate_random_strings([*'a,"\n \\#é🎬'], 500, 5) + ['x"\n,' * 20_000]
    tables = [
        [rng.sample(cells, rng.randint(1, 4)) for _ in range(4)] for _ in range(300)
    ]
    texts = []
    for table in tables:
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator=line_end * rng.randint(1, 2)).writerows(table)
        texts.append(rng.choice(["", csv_text.BYTE_ORDER_MARK]) + buffer.getvalue())

    def parse_csv(content):
        return transform(csv_text.split_records(content), csv_text.split_cells)

    assert apply(spark, parse_csv, texts) == tables


def test_record_json_keeps_last_duplicate_column_and_extra_cells(spark):
    rows = [(["a", "b", "a"], ["1", "2", "3", "4"]), (["a", "b"], ["1"])]
    records_df = create_df(spark, "header array<string>, cells array<string>", rows)
    assert collect_sorted_tuples(
        records_df.select(csv_text.record_json(col("header"), col("cells")))
    ) == [
        ('{"a":"1","b":null}',),
        ('{"a":"3","b":"2","null":["4"]}',),
    ]


@pytest.mark.usefixtures("either_ansi_mode")
def test_only_complete_json_objects_parse(spark):
    # Synthetic JSON, deliberately malformed.
    malformed = [
        None,
        "",
        "null",
        "[]",
        "[{}]",
        '"a"',
        '{"a":',
        "{} x",
        "{},{}",
        "{'a':1}",
        "{a:1}",
    ]
    malformed += ['{"Title":"a"},null] junk', '{},{"":""}]', "{}]"]
    assert apply(spark, json_text.parse_object, malformed) == [None] * len(malformed)
    valid = [" {} ", '{"a": null, "b": {"c": [1]}, "d": "\\u00e9\\n"}']
    expected = [[], [("a", None), ("b", '{"c":[1]}'), ("d", "é\n")]]
    assert apply(spark, json_text.parse_object, valid) == expected


def test_json_arrays_preserve_number_formatting(spark):
    valid = '[{"a": 1.50, "b": "x\\":1", "c":-1e2}, {}]'
    # Synthetic JSON, deliberately malformed.
    malformed = [
        '[{"a": 01}]',
        '[{"a": 1}, 2]',
        "[null]",
        '{"a": 1}',
        '[{"a": 1}',
        "[] []",
    ]
    parsed = apply(spark, json_text.parse_objects, [valid, "[]", *malformed])
    assert parsed[:2] == [[[("a", "1.50"), ("b", 'x":1'), ("c", "-1e2")], []], []]
    assert parsed[2:] == [None] * len(malformed)


def test_json_round_trip_preserves_cells(spark):
    cells = generate_random_strings([*'a"\\\n\t\x00/é🎬\u2028'], 500, 6)
    json_records = apply(
        spark, lambda cell: json_text.to_json_object({"a.b": cell}), cells
    )
    assert [json.loads(record)["a.b"] for record in json_records] == cells


def test_reasons_split_into_distinct_messages(spark):
    reasons = ["a; b; a", "; a;  b; ", "", None]
    actual = apply(spark, lambda reason: split_messages(reason, "?"), reasons)
    assert actual == [["a", "b"], ["a", " b"], ["?"], ["?"]]


def test_days_and_seconds_are_rounded_down_in_utc(spark):
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, 500_000, tzinfo=UTC)
    rows = [(before_epoch, before_epoch), (at(microseconds=-1), at(seconds=-1.5))]
    intervals_df = create_df(spark, "a timestamp, b timestamp", rows)
    result_df = intervals_df.select(
        times.utc_date("a"), times.utc_month("a"), times.seconds_between("a", "b")
    )
    assert collect_sorted_tuples(result_df) == [
        (date(1969, 12, 31), "1969-12", 0),
        (date(2025, 3, 31), "2025-03", -2),
    ]
