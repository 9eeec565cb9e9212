"""Feed recommendations for subscription lists, using collaborative filtering."""

import logging
from math import ceil

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from namewatch.functions.numbers import total
from namewatch.plans.joins import Lookup
from namewatch.plans.lineage import materialize
from namewatch.plans.ordering import top_n_per_group, with_row_number

log = logging.getLogger(__name__)

# Number of non-negative latent factors per list and feed. Each factor is treated as a topic.
_FACTORS = 16
_ALS_SETTINGS = {
    "implicitPrefs": True,
    "nonnegative": True,
    "regParam": 0.1,
    "maxIter": 6,
    "seed": 1,
}
_LISTINGS_PER_BLOCK = 500_000
# Candidates for a list are the most popular feeds plus the top feeds in this many of its highest-weighted topics.
_SUBJECTS_SEARCHED = 4
_POPULARITY = -1
# Lists are repartitioned so that each task scans about this many ranking entries.
PLACES_PER_TASK = 250_000
# Minimum list length for its last feed to be held out for evaluation.
_MIN_LIST_TO_HIDE = 3
# Floating-point sums vary in their last digits between runs, so scores are rounded before ranking.
_DECIMALS = 6


def recommend(subscriptions: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` unsubscribed feeds for each list as (file_path, rank, url).

    Expects materialized, distinct (file_path, url) rows. Implicit ALS is fitted on the full lists, so the cost is
    linear in their lengths and feed order is ignored. A feed's score is its predicted preference plus its
    popularity, which dominates when a list provides little signal.
    """
    if subscriptions.isEmpty():
        return recommend_most_popular(subscriptions, k)
    user_factors, item_factors = _factorise(subscriptions)
    sorted_factors = F.sort_array(
        F.arrays_zip("interests", F.lit(list(range(_FACTORS))).alias("number")),
        asc=False,
    )
    topics = F.array_append(
        F.slice(sorted_factors["number"], 1, _SUBJECTS_SEARCHED), _POPULARITY
    )
    topic_scores = item_factors.select(
        "url",
        F.posexplode(F.array_prepend("appeals", F.col("popularity"))).alias(
            "at", "appeal"
        ),
    )
    rankings = _rank_feeds_per_topic(
        subscriptions,
        topic_scores.select(
            "url", (F.col("at") + _POPULARITY).alias("subject"), "appeal"
        ),
        k,
    )
    candidates = _select_unsubscribed_feeds(
        subscriptions,
        user_factors.select("file_path", topics.alias("subjects")),
        rankings,
        k,
    )
    item_lookup = Lookup(
        materialize(item_factors.join(rankings, "url", "left_semi")), "url"
    )

    products = F.zip_with(
        "interests",
        "appeals",
        lambda user_factor, item_factor: user_factor * item_factor,
    )
    score = F.round(
        F.aggregate(products, "popularity", lambda acc, product: acc + product),
        _DECIMALS,
    )
    scored = item_lookup.join(
        candidates.select("file_path", "url")
        .distinct()
        .join(user_factors.hint("merge"), "file_path")
    )
    return top_n_per_group(scored, ["file_path"], [score.desc(), "url"], k).select(
        "file_path", "rank", "url"
    )


def recommend_most_popular(subscriptions: DataFrame, k: int = 10) -> DataFrame:
    """Return the `k` most popular unsubscribed feeds for each list, as a baseline for `recommend`."""
    popularity = subscriptions.groupBy("url").agg(
        F.lit(_POPULARITY).alias("subject"), F.count("*").alias("appeal")
    )
    user_topics = (
        subscriptions.select("file_path")
        .distinct()
        .withColumn("subjects", F.lit([_POPULARITY]))
    )
    candidates = _select_unsubscribed_feeds(
        subscriptions,
        user_topics,
        _rank_feeds_per_topic(subscriptions, popularity, k),
        k,
    )
    return candidates.filter(F.col("rank") <= k)


def _factorise(subscriptions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Fit ALS and return user factors (file_path, interests) and item factors (url, popularity, appeals).

    The dot product of the two factor arrays is the predicted preference.
    """
    users, items = (
        materialize(
            with_row_number(subscriptions.groupBy(key).count(), [], [key], "id")
        )
        for key in ("file_path", "url")
    )
    interactions = Lookup(items.select("url", F.col("id").alias("item")), "url").join(
        subscriptions, stored=True
    )
    ratings = interactions.join(users, "file_path").select(
        F.col("id").alias("user"), "item", F.lit(1.0).alias("rating")
    )
    num_blocks = ceil(subscriptions.count() / _LISTINGS_PER_BLOCK)
    model = (
        ALS(rank=_FACTORS, **_ALS_SETTINGS)
        .setNumBlocks(num_blocks)
        .fit(materialize(ratings))
    )

    factors = F.col("features").cast("array<double>")
    popularity = (F.col("count") / users.count()).alias("popularity")
    return (
        materialize(
            users.join(model.userFactors, "id").select(
                "file_path", factors.alias("interests")
            )
        ),
        materialize(
            items.join(model.itemFactors, "id").select(
                "url", popularity, factors.alias("appeals")
            )
        ),
    )


def _rank_feeds_per_topic(
    subscriptions: DataFrame, topic_scores: DataFrame, k: int
) -> DataFrame:
    """Rank (subject, url, appeal) rows within each topic and return (subject, place, url).

    Each ranking is truncated to the length of the longest subscription list plus `k`.
    """
    search_depths = subscriptions.groupBy("file_path").agg(
        (F.count("*") + k).alias("need")
    )
    ranked = with_row_number(
        topic_scores, ["subject"], [F.round("appeal", _DECIMALS).desc(), "url"], "place"
    )
    top_feeds = ranked.filter(
        F.col("place") <= search_depths.agg(F.max("need")).scalar()
    )
    return materialize(top_feeds.select("subject", "place", "url"))


def _select_unsubscribed_feeds(
    subscriptions: DataFrame, user_topics: DataFrame, rankings: DataFrame, k: int
) -> DataFrame:
    """Return candidate feeds as (file_path, rank, url) for each (file_path, subjects) row of `user_topics`.

    Each topic contributes at least `k` unsubscribed feeds where available, so a list of n feeds only needs the top
    n + k entries of a ranking. Spark does not account for this fan-out when sizing tasks, so the lists are first
    repartitioned based on the total number of entries to scan.
    """
    search_depth = F.array_size("listed") + k
    subscribed = subscriptions.groupBy("file_path").agg(
        F.collect_list("url").alias("listed")
    )
    user_profiles = materialize(user_topics.join(subscribed, "file_path"))
    num_entries = user_profiles.agg(
        total(search_depth * F.array_size("subjects"))
    ).first()[0]
    num_partitions = max(
        ceil(num_entries / PLACES_PER_TASK),
        subscriptions.sparkSession.sparkContext.defaultParallelism,
    )
    exploded = user_profiles.repartition(num_partitions, "file_path").withColumn(
        "subject", F.explode("subjects")
    )

    ranked_urls = F.sort_array(F.collect_list(F.struct("place", "url")))["url"]
    with_rankings = Lookup(
        materialize(rankings.groupBy("subject").agg(ranked_urls.alias("chart"))),
        "subject",
    ).join(exploded)
    unsubscribed = F.posexplode(
        F.array_except(F.slice("chart", 1, search_depth), "listed")
    ).alias("rank", "url")
    return with_rankings.select("file_path", unsubscribed).withColumn(
        "rank", F.col("rank") + 1
    )


def recommend_and_evaluate(subscriptions: DataFrame, k: int = 10) -> DataFrame:
    """Run `recommend` with the last feed of each sufficiently long list held out.

    `is_hit` flags recommendations that match the held-out feed. Logs the hit rate alongside that of the
    `recommend_most_popular` baseline.
    """
    list_window = Window.partitionBy("file_path")
    is_holdout = (F.count("*").over(list_window) >= _MIN_LIST_TO_HIDE) & (
        F.max("pos").over(list_window) == F.col("pos")
    )
    labelled = materialize(
        subscriptions.groupBy("file_path", "url")
        .agg(F.min("pos").alias("pos"))
        .withColumn("is_hit", is_holdout)
    )
    train = labelled.filter(~F.col("is_hit")).drop("is_hit", "pos")
    holdout = labelled.filter("is_hit").drop("pos")

    join_keys = ["file_path", "url"]
    recommendations = materialize(recommend(train, k))
    outcomes = holdout.join(
        recommendations.withColumnRenamed("rank", "learned"), join_keys, "left"
    ).join(
        recommend_most_popular(train, k).withColumnRenamed("rank", "popular"),
        join_keys,
        "left",
    )
    holdout_count, model_hits, baseline_hits = outcomes.agg(
        F.count("*"), F.count("learned"), F.count("popular")
    ).first()
    if holdout_count:
        message = "Hit rate over %d hidden feeds: %.1f%%, against %.1f%% for the most popular feeds"
        log.info(
            message,
            holdout_count,
            100 * model_hits / holdout_count,
            100 * baseline_hits / holdout_count,
        )
    return (
        recommendations.join(holdout, join_keys, "left")
        .fillna(False)
        .select("file_path", "rank", "url", "is_hit")
    )
