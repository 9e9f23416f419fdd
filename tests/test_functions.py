"""Edge case tests for column expressions."""

import csv
import datetime
import json
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyforge.functions import arrays, bands, dates, hashing, numeric, text
from tallyforge.functions.columns import constant_array, recode
from tallyforge.functions.json_text import json_object, without_code_fence
from tallyforge.sources.csv_files import csv_fields


@pytest.fixture
def apply(table):
    """Return a helper that evaluates an expression on column ``x`` for each input value."""

    def evaluate(expr_fn, values, dtype="string"):
        return [
            row[0]
            for row in table(f"x {dtype}", [(value,) for value in values])
            .select(expr_fn("x"))
            .collect()
        ]

    return evaluate


def test_parse_number_accepts_only_finite_decimals(apply):
    valid = {" 12.5\t": 12.5, "-3": -3.0, "+.5": 0.5, "7.": 7.0, "1e3": 1000.0}
    invalid = [
        "",
        " ",
        "n/a",
        "$88",
        "1,204.50",
        "NaN",
        "Infinity",
        "1e999",
        "5d",
        "0x10",
        "9 pcs",
        None,
    ]
    assert apply(numeric.parse_number, [*valid, *invalid]) == [
        *valid.values(),
        *[None] * len(invalid),
    ]


def test_finite_and_clip_preserve_nulls(apply):
    assert apply(
        numeric.finite, [1.0, math.nan, math.inf, -math.inf, None], "double"
    ) == [1.0, None, None, None, None]
    assert apply(
        lambda x: numeric.clip(x, 0.0, 1.0), [-1.0, 0.5, 2.0, None], "double"
    ) == [0.0, 0.5, 1.0, None]


def test_tiers_are_left_inclusive_and_bands_are_right_inclusive(apply):
    edges = [0.0, 0.4, 0.7, 1.0, None]
    assert apply(bands.risk_tier, edges, "double") == [
        "Low",
        "Medium",
        "High",
        "High",
        None,
    ]
    assert apply(bands.probability_band, edges, "double") == [
        "Low",
        "Low",
        "Medium",
        "High",
        None,
    ]
    assert apply(lambda x: bands.assign_band(x, [0, 6, 12]), [0, 6, 7, 13], "int") == [
        None,
        "(0, 6]",
        "(6, 12]",
        None,
    ]


@pytest.mark.parametrize("size", [2, 7, 10, 13])
def test_rank_bins_and_chunks_match_pandas_and_numpy(apply, size):
    positions = list(range(1, size + 1))
    assert apply(
        lambda x: bands.rank_bin(x, F.lit(size), 4), positions, "long"
    ) == list(pd.qcut(positions, 4, False))
    chunk_ids = [
        chunk_id
        for chunk_id, chunk in enumerate(np.array_split(positions, 3), 1)
        for _ in chunk
    ]
    assert (
        apply(lambda x: bands.chunk_number(x, F.lit(size), 3), positions, "long")
        == chunk_ids
    )


def test_rank_bin_assigns_single_row_to_first_bin(apply):
    assert apply(lambda x: bands.rank_bin(x, F.lit(1), 4), [1], "long") == [0]


def test_parses_day_first_dates(apply):
    inputs = [
        "09/01/23",
        " 9/1/23 ",
        "09/01/2023",
        "29/02/24",
        "29/02/23",
        "1/13/23",
        "1/1/023",
        "week 12",
        "",
        None,
    ]
    expected = [
        *[datetime.date(2023, 1, 9)] * 3,
        datetime.date(2024, 2, 29),
        *[None] * 6,
    ]
    assert apply(dates.parse_day_first, inputs) == expected


def test_whole_years_truncates_toward_zero(apply):
    days = [
        datetime.date(*parts)
        for parts in [(2000, 1, 1), (2000, 1, 2), (2025, 6, 1), (2026, 1, 1)]
    ]
    assert apply(
        lambda x: dates.whole_years(x, datetime.date(2025, 1, 1)), days, "date"
    ) == [25, 24, 0, -1]


def test_millisecond_and_negative_epochs_return_null(apply):
    epochs = [86_400, 1_735_516_800_000, -1]
    assert apply(dates.date_of_epoch, epochs, "long") == [
        datetime.date(1970, 1, 2),
        None,
        None,
    ]


def test_timestamp_arithmetic_ignores_daylight_saving(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    dst_gap_df = session.sql("SELECT TIMESTAMP_NTZ '2024-03-31 02:30:00.25' AS moment")
    start = dates.hour_start("moment")
    actual = dst_gap_df.select(
        start, dates.seconds_between(start, "moment"), dates.year_month("moment")
    ).first()
    assert tuple(actual) == (datetime.datetime(2024, 3, 31, 2), 1800.25, "2024-03")


def test_strip_and_words_handle_unicode_whitespace(apply):
    padded = f"{text.WHITE_SPACE}a\xa0b\r\nc{text.WHITE_SPACE}"
    assert apply(text.strip, [padded, text.WHITE_SPACE]) == ["a\xa0b\r\nc", ""]
    assert apply(text.words, [padded, text.WHITE_SPACE, None]) == [
        ["a", "b", "c"],
        [],
        [],
    ]


def test_longest_and_most_frequent_words_break_ties_by_first_occurrence(apply):
    token_lists = [["b", "aa", "cc", "aa", "b"], ["z"], []]
    assert apply(text.longest_word, token_lists, "array<string>") == ["aa", "z", None]
    assert apply(arrays.commonest, token_lists, "array<string>") == ["b", "z", None]
    assert apply(text.with_pairs, [["a", "b", "c"], ["a"], []], "array<string>") == [
        ["a", "b", "c", "a b", "b c"],
        ["a"],
        [],
    ]


def test_phrase_match_requires_whole_consecutive_tokens(apply):
    texts = ["not\tgood", "knot good", "not very good", "not good."]
    assert apply(lambda x: text.has_phrase(text.words(x), ["not good"]), texts) == [
        True,
        False,
        False,
        False,
    ]


def test_json_object_parsing_matches_python_json(apply):
    # These inputs deliberately include malformed JSON.
    texts = [
        '{"a": "x\\u00e9", "b": {"k": [1, true]}}',
        ' {\n "a": null, "b": 12 }\n',
        "{}",
        '{"a": "x"} and more',
        '{"a": "x"}{"a": "y"}',
        '{"a": "x"},{"a": "y"}',
        '{"a": "x"}]}',
        '{"a": "x",}',
        "{'a': 'x'}",
        '{"a": "line\nbreak"}',
        '{"other": "bad \\q escape"}',
        '{"a": "cut',
        '[{"a": "x"}]',
        "[]",
        "null",
        '"text"',
        "12",
        "",
    ]

    def parse_with_python(raw_json):
        try:
            decoded = json.loads(raw_json)
        except ValueError:
            return None
        if not isinstance(decoded, dict):
            return None
        values = (decoded.get(name) for name in "ab")
        return tuple(
            (
                v
                if v is None or isinstance(v, str)
                else json.dumps(v, separators=(",", ":"))
            )
            for v in values
        )

    parsed = apply(lambda x: json_object(x, ["a", "b"]), texts)
    assert [row and tuple(row) for row in parsed] == [
        parse_with_python(raw_json) for raw_json in texts
    ]


def test_strips_code_fences(apply):
    assert apply(
        without_code_fence, [" ```json\n{}\n``` ", "```{}", "{}", "a```b"]
    ) == ["\n{}\n", "{}", "{}", "a```b"]


def test_csv_parsing_matches_python_csv(apply):
    lines = [
        "a,b",
        "a,,",
        ",",
        '"a,b",c',
        '"say ""hi""",x',
        'in"side,x',
        '""',
        '"open,x',
        '"closed"late,x',
    ]

    def parse_with_python(line):
        try:
            return next(csv.reader([line], strict=True))
        except csv.Error:
            return None

    assert apply(csv_fields, lines) == [parse_with_python(line) for line in lines]


def test_parses_long_csv_line_without_truncation(apply):
    (fields,) = apply(csv_fields, ['"' + 'word ""q"" ' * 20_000 + '"' + ",x" * 20_000])
    assert len(fields) == 20_001 and fields[0] == 'word "q" ' * 20_000


def test_top_classes_are_strictly_above_threshold(apply):
    def get_top_classes(probabilities):
        return arrays.top_classes(
            probabilities, constant_array("abcd"), count=2, floor=0.1
        )

    assert apply(
        get_top_classes, [[0.2, 0.5, 0.2, 0.1], [0.9, 0.1, 0.0, 0.0]], "array<double>"
    ) == [["b", "a"], ["a"]]


def test_recode_with_null_and_column_defaults(apply):
    assert apply(lambda x: recode(x, {"On": 1}), ["On", "on", None]) == [1, None, None]
    assert apply(lambda x: recode(x, {"a": "b"}, default=F.col(x)), ["a", "c"]) == [
        "b",
        "c",
    ]


def test_hash_based_samples_are_uniform_and_independent(spark):
    samples = (
        spark.range(20_000)
        .select(*(hashing.uniform(name, 42, "id").alias(name) for name in "ab"))
        .toPandas()
    )
    assert samples.min().min() >= 0 and samples.max().max() < 1
    assert abs(samples.a.mean() - 0.5) < 0.01 and abs(samples.a.corr(samples.b)) < 0.03
