"""Operators for a run, which processes the latest fetch of each valid subscription's URL.

A URL counts once per subscription, but its listing is parsed and matched only once and then weighted.
All statistics are DataFrame aggregations, so task retries cannot cause double counting.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from namewatch.functions import wording
from namewatch.functions.numbers import safe_int_divide, total
from namewatch.operators.counting import count_entities, count_names, to_entities
from namewatch.operators.dictionary import Dictionary
from namewatch.operators.listings import (
    get_latest_fetches,
    extract_listing_posts,
    parse_listings,
    with_post_counts,
)
from namewatch.operators.subscriptions import FILE_NOT_FOUND, INVALID_JSON, is_malformed
from namewatch.plans.joins import salted_join


def get_subscribed_feeds(subscriptions: DataFrame, fetches: DataFrame) -> DataFrame:
    """Return one row per valid subscription URL, with its `subscriptions` count and parsed latest fetch.

    `subscriptions` is the output of `parse_documents`. A URL that was never fetched counts as not downloaded.
    """
    subscribed_urls = (
        subscriptions.filter("is_valid")
        .groupBy("url")
        .agg(F.count("*").alias("subscriptions"))
    )
    latest_fetches = get_latest_fetches(fetches).select("url", "fetch_id", "body")
    # Force a sort-merge join: bodies compress so well that Spark might broadcast them and parse them in too few tasks.
    return parse_listings(
        subscribed_urls.join(latest_fetches.hint("merge"), "url", "left")
    )


def extract_feed_posts(feeds: DataFrame) -> DataFrame:
    """Extract posts from `get_subscribed_feeds` output, each with its URL and `subscriptions` count."""
    return extract_listing_posts(feeds, "url", "subscriptions")


def statistics_aggregates(weight: Column) -> dict[str, Column]:
    """Build the statistics aggregate expressions for `with_post_counts` rows, weighted by `weight`."""

    def weighted_sum(value: Column) -> Column:
        return total(value.cast("long") * weight)

    downloaded = F.col("downloaded")
    parsed_count = F.col("posts_parsed")
    valid_count = F.col("posts_kept")
    aggregates = {
        "feeds_success": weighted_sum(downloaded),
        "feeds_failed": weighted_sum(~downloaded),
        "posts_success": weighted_sum(parsed_count),
        # Counts failed feeds for compatibility with existing reports; children_rejected counts malformed posts.
        "posts_failed": weighted_sum(~downloaded),
        "posts_filtered": weighted_sum(parsed_count - valid_count),
        "avg_chars": safe_int_divide(
            weighted_sum(F.col("kept_chars")), weighted_sum(valid_count)
        ),
        "children_rejected": weighted_sum(F.col("children_rejected")),
    }
    return {name: column.alias(name) for name, column in aggregates.items()}


def compute_processing_statistics(feeds: DataFrame) -> DataFrame:
    """Aggregate `get_subscribed_feeds` output into a single row of run statistics."""
    return with_post_counts(feeds).agg(
        *statistics_aggregates(F.col("subscriptions")).values()
    )


def count_run_entities(feeds: DataFrame, dictionary: Dictionary) -> DataFrame:
    """Count entities in `get_subscribed_feeds` output, weighted by subscription count."""
    return count_entities(extract_feed_posts(feeds), dictionary, weight="subscriptions")


def count_entities_per_folder(feeds: DataFrame, dictionary: Dictionary) -> DataFrame:
    """Count the run's entities for each entities_dir in `dictionary`, in a single pass over the posts."""
    name_counts = count_names(
        extract_feed_posts(feeds), dictionary, weight="subscriptions"
    )
    return to_entities(name_counts, dictionary, also=["entities_dir"])


def count_entities_per_file(
    subscriptions: DataFrame, feeds: DataFrame, dictionary: Dictionary
) -> DataFrame:
    """Count entities per file_path, treating each subscription file as a separate run."""
    counts_per_url = count_names(extract_feed_posts(feeds), dictionary, ["url"])
    subscription_counts = (
        subscriptions.filter("is_valid")
        .groupBy("file_path", "url")
        .agg(F.count("*").alias("times"))
    )
    counts_per_file = (
        salted_join(subscription_counts, counts_per_url, "url")
        .groupBy("file_path", "name")
        .agg(F.sum(F.col("n") * F.col("times")).alias("n"))
    )
    return to_entities(counts_per_file, dictionary)


def join_feed_results(subscriptions: DataFrame, feeds: DataFrame) -> DataFrame:
    """Left join `parse_documents` rows to their feed results. The added columns are null for invalid rows."""
    keyed_subscriptions = subscriptions.withColumn(
        "url", F.when(F.col("is_valid"), F.col("url"))
    )
    return salted_join(
        keyed_subscriptions,
        with_post_counts(feeds).drop("subscriptions"),
        "url",
        "left",
    )


def get_feed_statuses(results: DataFrame) -> DataFrame:
    """Return the download status and post counts for each valid row of `join_feed_results`."""
    status = F.when(F.col("downloaded"), "ok").otherwise("failed").alias("status")
    return results.filter("is_valid").select(
        "file_path",
        "pos",
        "name",
        "url",
        "fetch_id",
        status,
        "posts_parsed",
        "posts_kept",
    )


def compute_file_outcomes(results: DataFrame) -> DataFrame:
    """Compute the outcome and statistics of each file in `join_feed_results`, treating it as a separate run."""
    aggregates = statistics_aggregates(F.lit(1))
    metric_names = [
        "feeds_success",
        "feeds_failed",
        "posts_success",
        "posts_filtered",
        "avg_chars",
    ]
    file_statistics = results.groupBy("file_path", "file_fault").agg(
        F.count_if(is_malformed()).alias("malformed"),
        *(aggregates[name] for name in metric_names)
    )
    outcome = (
        F.when(F.col("file_fault").isNotNull(), F.col("file_fault"))
        .when(F.col("feeds_success") + F.col("feeds_failed") == 0, "no_subscriptions")
        .when(F.col("posts_success") == F.col("posts_filtered"), "no_posts")
        .otherwise("ok")
    )
    return file_statistics.select(
        "file_path", outcome.alias("outcome"), "malformed", *metric_names
    )


def build_input_diagnostics(results: DataFrame) -> DataFrame:
    """Return (file_path, message, n) for unreadable files, malformed entries, failed downloads and parse errors."""
    file_error = F.col("file_fault")
    downloaded = F.col("downloaded")
    parse_error_count = F.col("children_rejected") + F.col("fault").isNotNull().cast(
        "int"
    )
    message = (
        F.when(
            file_error == FILE_NOT_FOUND,
            F.format_string(wording.FILE_NOT_FOUND, "file_path"),
        )
        .when(
            file_error == INVALID_JSON,
            F.format_string(wording.INVALID_JSON, "file_path"),
        )
        .when(is_malformed(), wording.MALFORMED_SUBSCRIPTION)
        .when(~downloaded, F.format_string(wording.DOWNLOAD_FAILED, "name", "url"))
        .when(
            parse_error_count > 0, F.format_string(wording.PARSE_FAILED, "name", "url")
        )
    )
    return (
        results.withColumn("message", message)
        .filter(F.col("message").isNotNull())
        .groupBy("file_path", "message")
        .agg(F.sum(F.when(downloaded, parse_error_count).otherwise(1)).alias("n"))
    )


def file_diagnostics(results: DataFrame) -> DataFrame:
    """Combine `build_input_diagnostics` with any error that would abort each file's run, and add the severity."""
    error = F.when(F.col("outcome") == "no_posts", wording.NO_POSTS).otherwise(
        wording.NO_SUBSCRIPTIONS
    )
    failed_files = compute_file_outcomes(results).filter(F.col("outcome") != "ok")
    messages = build_input_diagnostics(results).unionByName(
        failed_files.select("file_path", error.alias("message"), F.lit(1).alias("n"))
    )
    return messages.select(
        "file_path",
        "message",
        wording.severity(F.col("message")).alias("severity"),
        "n",
    )
