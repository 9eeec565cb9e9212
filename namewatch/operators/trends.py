"""Mention trends by time, feed, score and author.

Daily and weekly windows hold one row per calendar period, so their partitions stay small. Orderings by feed
or score can grow with the dataset, so they use `namewatch.plans.ordering`.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from namewatch.functions.numbers import null_to_zero, safe_int_divide, total
from namewatch.functions.times import to_microseconds, utc_date, week_start
from namewatch.operators.counting import count_entities
from namewatch.operators.dictionary import ENTITY_COLUMNS, Dictionary
from namewatch.operators.matching import current_posts, mentions
from namewatch.operators.ranking import rank_entities
from namewatch.plans.lineage import materialize
from namewatch.plans.ordering import min_before, sum_before, with_running_aggregates

DAYS_PER_WEEK = 7


def _filter_dated_posts(posts: DataFrame) -> DataFrame:
    return posts.filter(F.col("created_at").isNotNull())


def compute_daily_trend(
    posts: DataFrame, dictionary: Dictionary, min_posts: int = 3, burst_factor: int = 4
) -> DataFrame:
    """Count distinct posts per name and creation date, with a rolling sum over the previous seven days.

    A day is a burst if its count reaches both `min_posts` and `burst_factor` times the prior week's daily mean.
    The first seven days of data lack a full lookback window and are never flagged.
    """
    name_mentions = mentions(
        _filter_dated_posts(posts),
        dictionary,
        "post_id",
        utc_date("created_at").alias("created_day"),
    )
    daily_counts = materialize(
        name_mentions.groupBy("name", "created_day").agg(
            F.count_distinct("post_id").alias("n_posts")
        )
    )
    n_posts = F.col("n_posts")
    prior_week_window = (
        Window.partitionBy("name")
        .orderBy(F.unix_date("created_day"))
        .rangeBetween(-DAYS_PER_WEEK, -1)
    )
    is_burst = (
        (n_posts >= min_posts)
        & (DAYS_PER_WEEK * n_posts >= burst_factor * F.col("prior_week"))
        & (
            F.date_diff("created_day", daily_counts.agg(F.min("created_day")).scalar())
            >= DAYS_PER_WEEK
        )
    )
    with_prior_week = daily_counts.withColumn(
        "prior_week", null_to_zero(F.sum(n_posts).over(prior_week_window))
    )
    return with_prior_week.withColumn("is_burst", is_burst)


def compute_weekly_ranks(posts: DataFrame, dictionary: Dictionary) -> DataFrame:
    """Rank entities within each post creation week, with the rank change from the previous calendar week."""
    weekly_posts = _filter_dated_posts(posts).withColumn(
        "week_start", week_start(utc_date("created_at"))
    )
    ranked = rank_entities(
        count_entities(weekly_posts, dictionary, ["week_start"]),
        dictionary,
        ["week_start"],
    )
    entity_window = Window.partitionBy(*ENTITY_COLUMNS).orderBy("week_start")
    is_consecutive_week = (
        F.date_diff("week_start", F.lag("week_start").over(entity_window))
        == DAYS_PER_WEEK
    )
    return (
        ranked.select("week_start", *ENTITY_COLUMNS, "n", "rank")
        .withColumn(
            "previous_rank",
            F.when(is_consecutive_week, F.lag("rank").over(entity_window)),
        )
        .withColumn("places_gained", F.col("previous_rank") - F.col("rank"))
    )


def find_first_mentions_per_feed(posts: DataFrame, dictionary: Dictionary) -> DataFrame:
    """Return each name's first mention per feed, with its arrival order and seconds since the earliest overall."""
    first_at = F.col("first_at")
    first_mentions = (
        mentions(_filter_dated_posts(posts), dictionary, "feed_url", "created_at")
        .groupBy("name", "feed_url")
        .agg(F.min("created_at").alias("first_at"))
    )
    ordered = with_running_aggregates(
        first_mentions,
        ["name"],
        ["first_at", "feed_url"],
        earlier=sum_before(F.lit(1)),
        origin=min_before(first_at),
    )
    lag_micros = F.unix_micros(first_at) - F.unix_micros(F.coalesce("origin", first_at))
    return ordered.select(
        "name",
        "feed_url",
        "first_at",
        (F.col("earlier") + 1).alias("arrival_no"),
        safe_int_divide(lag_micros, F.lit(to_microseconds(timedelta(seconds=1)))).alias(
            "lag_seconds"
        ),
    )


def compute_engagement(posts: DataFrame, dictionary: Dictionary) -> DataFrame:
    """Compute each name's post count, total score, exact median score and top post from the latest captures.

    The median comes from cumulative counts over the name's score histogram, so no single task has to hold
    all scores for a name.
    """
    score, n = F.col("score"), F.col("n")
    histogram = (
        current_posts(posts, dictionary, "score")
        .select("post_id", "score", F.explode("names").alias("name"))
        .groupBy("name", "score")
        .agg(F.count("*").alias("n"), F.min("post_id").alias("post_id"))
    )
    cumulative_counts = with_running_aggregates(
        histogram, ["name"], [score.asc_nulls_last()], below=sum_before(n)
    )
    scored_post_counts = cumulative_counts.groupBy("name").agg(
        total(F.when(score.isNotNull(), n)).alias("scored")
    )

    def get_score_at(index: Column) -> Column:
        return F.max(
            F.when(index.between(F.col("below"), F.col("below") + n - 1), score)
        ).cast("double")

    middle_scores_sum = get_score_at(
        F.shiftright(F.col("scored") - 1, 1)
    ) + get_score_at(F.shiftright("scored", 1))
    return (
        dictionary.derive(scored_post_counts)
        .join(cumulative_counts)
        .groupBy("name")
        .agg(
            F.sum(n).alias("n_posts"),
            F.sum(n * score).alias("total_score"),
            (middle_scores_sum / 2).alias("median_score"),
            F.max_by("post_id", score).alias("top_post_id"),
        )
    )


def compute_author_concentration(posts: DataFrame, dictionary: Dictionary) -> DataFrame:
    """Compute each name's author count, most active author (`top_author`) and their share of posts (`top_share`).

    A share near 1 means that a single account drives the name's popularity. Captures without an author are
    excluded, and ties are broken by author name in code-point order.
    """
    author_counts = (
        mentions(posts.dropna(subset="author"), dictionary, "author", "post_id")
        .groupBy("name", "author")
        .agg(F.count_distinct("post_id").alias("n"))
    )
    return author_counts.groupBy("name").agg(
        F.sum("n").alias("n_posts"),
        F.count("*").alias("n_authors"),
        F.min(F.struct(-F.col("n"), "author"))["author"].alias("top_author"),
        (F.max("n") / F.sum("n")).alias("top_share"),
    )
