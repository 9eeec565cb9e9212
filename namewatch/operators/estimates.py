"""Approximate aggregations that use mergeable sketches and sampling to avoid large shuffles."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from namewatch.operators.dictionary import Dictionary
from namewatch.operators.matching import (
    mentions,
    find_distinct_post_names,
    tokenize_posts,
)
from namewatch.operators.posts import filter_valid_posts, post_length

# 2**14 HyperLogLog registers give a standard error of 0.8% in at most 16 KB, and far less for small sets.
_REGISTER_BITS = 14
# Quantiles have a relative rank error of at most 1/_QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2000
# A frequent-items sketch with m counters has an error of at most 3.5/m of all occurrences. This many counters
# per potentially frequent token keep the error below a quarter of the reporting threshold.
_COUNTERS_PER_TOKEN = 16
# Per-task sketches are merged into this many sketches, whose counts are then summed in a regular aggregation.
_NUM_SKETCHES = 256


def distinct_sketch(column: str) -> Column:
    """Aggregate non-null values into a HyperLogLog sketch. Values are hashed first so that '' is not skipped."""
    return F.hll_sketch_agg(
        F.when(F.col(column).isNotNull(), F.xxhash64(column)), _REGISTER_BITS
    )


def estimate_name_reach(posts: DataFrame, dictionary: Dictionary) -> DataFrame:
    """Return the exact row count and approximate distinct author and feed counts for each mentioned name."""
    return (
        mentions(posts, dictionary, "author", "feed_url")
        .groupBy("name")
        .agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_estimate(distinct_sketch("author")).alias("authors"),
            F.hll_sketch_estimate(distinct_sketch("feed_url")).alias("feeds"),
        )
    )


def estimate_frequent_unknown_tokens(
    posts: DataFrame, dictionary: Dictionary, inverse_support: int = 1000
) -> DataFrame:
    """Return (token, n_estimate) for tokens that make up at least 1/`inverse_support` of out-of-dictionary tokens.

    Tokens at or below half that frequency are never reported. Memory per task is independent of the
    vocabulary size.
    """
    n_counters = _COUNTERS_PER_TOKEN * inverse_support
    # Each sketch emits its top-k tokens, plus an item with a null token that holds its total count.
    items = F.array_append(
        F.expr(f"approx_top_k(name, {n_counters}, {n_counters})"),
        F.struct(F.lit(None).cast("string").alias("item"), F.count("*").alias("count")),
    )
    top_tokens = (
        dictionary.exclude(tokenize_posts(posts))
        .groupBy(F.pmod(F.spark_partition_id(), _NUM_SKETCHES))
        .agg(items.alias("items"))
        .select(F.inline("items"))
        .groupBy(F.col("item").alias("token"))
        .agg(F.sum("count").alias("n_estimate"))
        .orderBy(F.desc("n_estimate"))
        .limit(2 * inverse_support + 1)
    )
    # Set the threshold midway between the frequencies that must be reported and those that must not.
    with_threshold = top_tokens.withColumn(
        "cut", 0.75 * F.max("n_estimate").over(Window.partitionBy()) / inverse_support
    )
    return with_threshold.filter(
        F.col("token").isNotNull() & (F.col("n_estimate") >= F.col("cut"))
    ).drop("cut")


def estimate_length_quantiles(
    posts: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Return each feed's valid post count and approximate post length percentiles, in columns such as p50."""
    estimates = F.percentile_approx(
        post_length(),
        [percentile / 100 for percentile in percentiles],
        _QUANTILE_ACCURACY,
    )
    return (
        filter_valid_posts(posts)
        .groupBy("feed_url")
        .agg(
            F.count("*").alias("posts_kept"),
            *(
                estimates[index].alias(f"p{percentile}")
                for index, percentile in enumerate(percentiles)
            ),
        )
    )


def estimate_name_counts(
    posts: DataFrame, dictionary: Dictionary, sampling_factor: int = 10
) -> DataFrame:
    """Estimate post counts per name, with standard errors, by tokenising a 1/`sampling_factor` sample of posts.

    Sampling uses a hash of post_id, so it is deterministic and includes every row of a sampled post.
    """
    sampled_posts = posts.filter(F.pmod(F.xxhash64("post_id"), sampling_factor) == 0)
    n_sampled = F.count("*")
    return (
        find_distinct_post_names(sampled_posts, dictionary)
        .groupBy("name")
        .agg(
            n_sampled.alias("n_sampled"),
            (n_sampled * sampling_factor).alias("n_estimate"),
            F.sqrt(n_sampled * (sampling_factor * (sampling_factor - 1))).alias(
                "std_error"
            ),
        )
    )
