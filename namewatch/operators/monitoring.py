"""Monitor feed health across the full fetch log: failures, outages, listing overlap and unused subscriptions."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from namewatch.functions.numbers import null_to_zero
from namewatch.functions.times import to_microseconds, utc_date
from namewatch.operators.listings import (
    FETCH_ORDER,
    listed_post_ids,
    parse_listings,
    with_post_counts,
)
from namewatch.plans.ordering import (
    top_n_per_group,
    max_before,
    sum_before,
    with_running_aggregates,
)

# Number of consecutive failures at which a feed is reported as down.
ALERT_FAILURE_THRESHOLD = 3


def compute_daily_health(fetches: DataFrame) -> DataFrame:
    """Count fetches, failed downloads, unparsable bodies and posts per url and UTC day."""
    fetch_stats = with_post_counts(
        parse_listings(fetches.select("fetch_id", "url", "fetched_at", "body"))
    )
    daily_stats = (
        fetch_stats.drop("kept_chars", "children_rejected")
        .distinct()
        .groupBy("url", utc_date("fetched_at").alias("fetch_day"))
        .agg(
            F.count("*").alias("fetches"),
            F.count_if(~F.col("downloaded")).alias("failed"),
            F.count("fault").alias("unparsable"),
            F.sum("posts_parsed").alias("posts_parsed"),
            F.sum("posts_kept").alias("posts_kept"),
        )
    )
    return daily_stats.withColumn("failure_rate", F.col("failed") / F.col("fetches"))


def get_download_attempts(fetches: DataFrame) -> DataFrame:
    """Return deduplicated fetches without their bodies: fetch_id, url, fetched_at and `failed`."""
    return fetches.select(
        "fetch_id", "url", "fetched_at", F.col("body").isNull().alias("failed")
    ).distinct()


def _with_streak_id(attempts: DataFrame) -> DataFrame:
    """Add a `streak` id per url. A streak is zero or more consecutive failures plus the success that ends them."""
    prior_successes = sum_before((~F.col("failed")).cast("int"))
    return with_running_aggregates(
        attempts, ["url"], FETCH_ORDER, streak=prior_successes
    )


def find_outages(attempts: DataFrame) -> DataFrame:
    """Find each run of consecutive failures in `get_download_attempts` output, with its recovery time, if any."""
    failed = F.col("failed")
    fetched_at = F.col("fetched_at")
    first_failure = F.min(F.when(failed, F.struct(*FETCH_ORDER)))
    return (
        _with_streak_id(attempts)
        .groupBy("url", "streak")
        .agg(
            first_failure["fetch_id"].alias("first_fetch_id"),
            first_failure["fetched_at"].alias("started_at"),
            F.max(F.when(failed, fetched_at)).alias("last_failed_at"),
            F.count_if(failed).alias("failures"),
            F.max(F.when(~failed, fetched_at)).alias("recovered_at"),
        )
        .filter(F.col("failures") > 0)
        .drop("streak")
    )


def alerts(
    attempts: DataFrame, *keep_cols: str, failures: int = ALERT_FAILURE_THRESHOLD
) -> DataFrame:
    """Return fetches that trigger an alert: 'down' at `failures` consecutive failures, 'recovered' at the next success.

    `keep_cols` lists additional columns to return, which must be constant per url.
    """
    failed = F.col("failed")
    # With the success sorted first, a streak's top rows include every fetch that can trigger an alert.
    candidates = top_n_per_group(
        _with_streak_id(attempts),
        ["url", "streak"],
        ["failed", *FETCH_ORDER],
        failures + 1,
    )
    streaks = candidates.groupBy("url", "streak", *keep_cols).agg(
        F.sort_array(F.collect_list(F.when(failed, F.struct(*FETCH_ORDER)))).alias(
            "failures"
        ),
        F.max(F.when(~failed, F.struct(*FETCH_ORDER))).alias("success"),
    )
    alert_triggers = F.create_map(
        F.lit("down"), F.get("failures", failures - 1), F.lit("recovered"), "success"
    )
    return (
        streaks.filter(F.array_size("failures") >= failures)
        .select("url", *keep_cols, F.explode(alert_triggers).alias("alert", "cause"))
        .filter(F.col("cause").isNotNull())
        .select("cause.fetch_id", "url", "cause.fetched_at", "alert", *keep_cols)
    )


def last_attempts(attempts: DataFrame, n: int = ALERT_FAILURE_THRESHOLD) -> DataFrame:
    """Return the latest `n` attempts for each url, including any duplicate rows."""
    recency_rank = F.dense_rank().over(
        Window.partitionBy("url").orderBy(*map(F.desc, FETCH_ORDER))
    )
    return (
        attempts.withColumn("age", recency_rank).filter(F.col("age") <= n).drop("age")
    )


def find_alerts_since(
    attempts: DataFrame, failures: int = ALERT_FAILURE_THRESHOLD
) -> DataFrame:
    """Return each url's `alerts` at or after the timestamp in its `since` column. `attempts` may contain duplicates.

    Whether a fetch triggers an alert depends only on the preceding `failures` attempts, so the lookback into
    earlier history is limited to that many.
    """
    is_recent = F.col("fetched_at") >= F.col("since")
    with_lookback = (
        attempts.filter(is_recent)
        .unionByName(last_attempts(attempts.filter(~is_recent), failures))
        .distinct()
    )
    return (
        alerts(with_lookback, "since", failures=failures)
        .filter(is_recent)
        .drop("since")
    )


def compute_turnover(fetches: DataFrame) -> DataFrame:
    """Compare the post ids of each listing with those of the previous listing for the same url.

    Consecutive listings with no ids in common suggest that posts were missed between the two fetches.
    """
    id_sets = parse_listings(fetches).select(
        "fetch_id", "url", "fetched_at", listed_post_ids().alias("ids")
    )
    # Filtering on an aggregate blocks predicate pushdown, which would parse the bodies twice.
    listings = (
        id_sets.groupBy("fetch_id", "url", "fetched_at")
        .agg(F.first("ids").alias("ids"))
        .filter(F.array_size("ids") > 0)
    )
    with_previous = with_running_aggregates(
        listings,
        ["url"],
        FETCH_ORDER,
        previous=max_before(F.struct(*FETCH_ORDER, "ids")),
    )

    def size_or_zero(column: Column | str) -> Column:
        return null_to_zero(F.array_size(column)).cast("long")

    overlap_count = size_or_zero(F.array_intersect("ids", "previous.ids"))
    return with_previous.select(
        "fetch_id",
        "url",
        "fetched_at",
        F.col("previous.fetch_id").alias("previous_fetch_id"),
        size_or_zero("ids").alias("n_posts"),
        (size_or_zero("ids") - overlap_count).alias("n_new"),
        (size_or_zero("previous.ids") - overlap_count).alias("n_dropped"),
        (F.col("previous").isNotNull() & (overlap_count == 0)).alias("possible_gap"),
    )


def compute_polling_intervals(turnover: DataFrame) -> DataFrame:
    """Compute actual and recommended polling intervals for urls with multiple listings in `compute_turnover` output.

    advised_hours is the time for new posts to replace half of the url's largest listing, which leaves headroom
    for bursts; it is null if there were no new posts. If there are gaps, the true post rate may be higher.
    """
    fetch_ts = F.unix_micros("fetched_at")
    elapsed_hours = (F.max(fetch_ts) - F.min(fetch_ts)) / to_microseconds(
        timedelta(hours=1)
    )
    new_post_count = F.sum(
        F.when(F.col("previous_fetch_id").isNotNull(), F.col("n_new"))
    )
    feed_stats = turnover.groupBy("url").agg(
        F.count("*").alias("listings"),
        new_post_count.alias("new_posts"),
        F.count_if("possible_gap").alias("gaps"),
        F.try_divide(elapsed_hours, F.count("previous_fetch_id")).alias("polled_hours"),
        F.try_divide(elapsed_hours * F.max("n_posts") / 2, new_post_count).alias(
            "advised_hours"
        ),
    )
    return feed_stats.filter(F.col("listings") > 1)


def audit_subscriptions(subscriptions: DataFrame, attempts: DataFrame) -> DataFrame:
    """Reconcile `get_valid_subscriptions` with `get_download_attempts` output, returning one row per url in either."""
    subscription_stats = (
        subscriptions.groupBy("url", "file_path")
        .count()
        .groupBy("url")
        .agg(
            F.sum("count").alias("subscriptions"),
            F.count("*").alias("n_files"),
            F.count_if(F.col("count") > 1).alias("files_with_repeats"),
        )
    )
    fetch_stats = attempts.groupBy("url").agg(
        F.count("*").alias("fetches"), F.every("failed").alias("dead")
    )
    status = (
        F.when(F.col("subscriptions") == 0, "unsubscribed")
        .when(F.col("fetches") == 0, "never_fetched")
        .when(F.col("dead"), "never_downloaded")
        .otherwise("active")
    )
    return (
        subscription_stats.join(fetch_stats, "url", "full")
        .fillna(0)
        .withColumn("status", status)
        .drop("dead")
    )
