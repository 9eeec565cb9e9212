"""Tests for the text and time functions shared by all operators."""

from datetime import UTC, date, datetime

from pyspark.sql import functions as F

from namewatch.functions import text, times
from tests.support.builders import make_df, rows


def assert_column_results(
    spark, column_fn, cases: dict, data_type: str = "string"
) -> None:
    input_df = make_df(spark, f"value {data_type}", [(value,) for value in cases])
    assert dict(rows(input_df.withColumn("result", column_fn(F.col("value"))))) == cases


def test_trim_strips_control_characters_and_preserves_unicode_spaces(spark):
    cases = {
        "\x00\t a b\r\n": "a b",
        "\u00a0a\u2003": "\u00a0a\u2003",
        " \x1f ": "",
        "": "",
        None: None,
    }
    assert_column_results(spark, text.trim_blanks, cases)


def test_tokenizer_splits_only_on_ascii_whitespace(spark):
    cases = {
        " One\ttwo\x0bTHREE\r\n": ["one", "two", "three"],
        "a\u00a0b c\x1fd e\u0085f": ["a\u00a0b", "c\x1fd", "e\u0085f"],
        "C++, (x)": ["c++,", "(x)"],
        " \n": [],
        "": [],
    }
    assert_column_results(spark, text.tokens, cases)


def test_lowercase_uses_full_unicode_case_mapping(spark):
    words = ["TITLE", "ÉMILE", "İSTANBUL", "ΟΔΟΣ ΣΑ", "STRAẞE", "𐐀", "霧😀"]
    assert_column_results(spark, text.lowercase, {word: word.lower() for word in words})


def test_has_content_requires_code_point_above_ascii_space(spark):
    assert_column_results(
        spark,
        text.has_content,
        {"x": True, " \x01x": True, "\u00a0": True, " \t\x00": False, "": False},
    )


def test_length_counts_utf16_code_units(spark):
    assert_column_results(spark, text.utf16_length, {"": 0, "é霧": 2, "a😀": 3})


def test_hour_and_week_truncation_uses_utc_including_before_epoch(spark):
    late_sunday = datetime(2025, 1, 12, 23, 59, 59, tzinfo=UTC)
    pre_epoch = datetime(1969, 12, 31, 23, 30, tzinfo=UTC)
    expected_hours = {
        ts: ts.replace(minute=0, second=0) for ts in (late_sunday, pre_epoch)
    }
    expected_weeks = {late_sunday: date(2025, 1, 6), pre_epoch: date(1969, 12, 29)}
    assert_column_results(spark, times.utc_hour, expected_hours, "timestamp")
    assert_column_results(
        spark,
        lambda ts: times.week_start(times.utc_date(ts)),
        expected_weeks,
        "timestamp",
    )
