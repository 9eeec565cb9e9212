"""Check that approximate queries match exact results within their documented error bounds."""

from bisect import bisect_left, bisect_right
from math import sqrt

import pytest

from namewatch.operators.estimates import estimate_name_reach
from namewatch.queries import estimates
from namewatch.queries.data_sql import (
    ENTRIES,
    IS_VALID_POST,
    POST_LENGTH,
    matching_ctes,
    utc_timestamp_sql,
)
from tests.support.builders import make_dictionary, rows
from tests.support.comparison import sql_rows


def assert_close_counts(
    approx: list[tuple], exact: list[tuple], estimated: list[int]
) -> None:
    """Assert that `estimated` column values are all within 20%, 99% are within 5%, and preceding columns are equal."""
    pairs = list(zip(approx, sorted(exact), strict=True))
    assert pairs and all(
        left[: estimated[0]] == right[: estimated[0]] for left, right in pairs
    )
    for column_index in estimated:
        errors = [
            (abs(left[column_index] - right[column_index]), right[column_index])
            for left, right in pairs
        ]
        assert all(error <= max(0.2 * exact_count, 3) for error, exact_count in errors)
        assert sum(
            error <= max(0.05 * exact_count, 2) for error, exact_count in errors
        ) >= 0.99 * len(errors)


def test_reach(spark, sample_dir):
    sql = f"""WITH {ENTRIES}, {matching_ctes("posts", "entries")}
        SELECT name, count(*), count(DISTINCT author), count(DISTINCT feed_url) FROM mentions GROUP BY name"""
    approx = rows(estimates.approx_entity_reach(spark, sample_dir))
    assert_close_counts(approx, sql_rows(sql, sample_dir), estimated=[2, 3])


def test_reach_when_feed_cardinality_exceeds_sketch_capacity(spark):
    columns = [
        "'t' AS title",
        "'alder' AS selftext",
        "string(NULL) AS author",
        "string(id) AS feed_url",
    ]
    approx = rows(
        estimate_name_reach(
            spark.range(200_000).selectExpr(*columns), make_dictionary(spark, "Alder")
        )
    )
    assert_close_counts(approx, [("alder", 200_000, 0, 200_000)], estimated=[3])


def test_weekly_reach(spark, sample_dir):
    sql = f"""WITH {matching_ctes()}
        SELECT name, date_trunc('week', day)::DATE, count(DISTINCT day), count(DISTINCT author)
        FROM (SELECT name, author, {utc_timestamp_sql("created_at")}::DATE AS day FROM mentions)
        WHERE author IS NOT NULL AND day IS NOT NULL GROUP BY ALL"""
    approx = rows(estimates.approx_weekly_reach(spark, sample_dir))
    assert_close_counts(approx, sql_rows(sql, sample_dir), estimated=[3])


def test_frequent_unknown_tokens(spark, large_sample_dir):
    sql = f"""WITH {matching_ctes()}
        SELECT name, count(*) FROM tokens ANTI JOIN entities ON name = lower(entity_name) GROUP BY name"""
    exact = dict(sql_rows(sql, large_sample_dir))
    approx = dict(
        rows(estimates.approx_frequent_unknown_tokens(spark, large_sample_dir))
    )
    threshold = sum(exact.values()) / 1000
    assert (
        approx
        and {token for token, n in exact.items() if n >= threshold} <= approx.keys()
    )
    assert all(
        exact[token] >= threshold / 2 >= abs(n - exact[token])
        for token, n in approx.items()
    )


def test_length_quantiles(spark, large_sample_dir):
    sql = f"SELECT feed_url, list_sort(list({POST_LENGTH})) FROM posts WHERE {IS_VALID_POST} GROUP BY feed_url"
    exact = dict(sql_rows(sql, large_sample_dir))
    approx = rows(estimates.approx_post_length_quantiles(spark, large_sample_dir))
    assert [row[:2] for row in approx] == sorted(
        (feed, len(lengths)) for feed, lengths in exact.items()
    )
    for feed, n, *values in approx:
        for quantile, value in zip((0.5, 0.9, 0.99), values, strict=True):
            min_rank = bisect_left(exact[feed], value)
            max_rank = bisect_right(exact[feed], value)
            assert (
                min_rank < max_rank
                and min_rank <= (quantile + 0.005) * n
                and max_rank >= (quantile - 0.005) * n
            )


def test_sampled_counts(spark, large_sample_dir):
    sql = f"WITH {matching_ctes()} SELECT name, count(DISTINCT post_id) FROM mentions GROUP BY name"
    exact = dict(sql_rows(sql, large_sample_dir))
    approx = rows(estimates.sampled_entity_counts(spark, large_sample_dir))
    for name, sample_count, estimate, standard_error in approx:
        assert sample_count <= exact[name]
        assert (estimate, standard_error) == (
            10 * sample_count,
            pytest.approx(sqrt(90 * sample_count)),
        )
    estimated = {name: estimate for name, _, estimate, _ in approx}
    frequent = {name: n for name, n in exact.items() if n >= 200}
    assert frequent and all(
        abs(estimated.get(name, 0) - n) <= 18 * sqrt(n) for name, n in frequent.items()
    )
