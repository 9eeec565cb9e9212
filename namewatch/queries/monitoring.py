"""Monitoring queries for feeds and subscriptions."""

from pyspark.sql import DataFrame, SparkSession

from namewatch.operators import monitoring
from namewatch.operators.formats import profile_json_schema
from namewatch.operators.subscriptions import get_valid_subscriptions
from namewatch.queries import data
from namewatch.sources.tables import read_table


def feed_health_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count download failures, parse failures and posts per feed and day."""
    return monitoring.compute_daily_health(data.fetches(spark, data_dir))


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed's outages (consecutive failed downloads) and their recovery times."""
    return monitoring.find_outages(
        monitoring.get_download_attempts(read_table(spark, data_dir, "feed_fetches"))
    )


def listing_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each listing with the previous one and flag gaps where polling may have missed posts."""
    return monitoring.compute_turnover(data.fetches(spark, data_dir)).drop("fetched_at")


def listing_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types in feed responses, with first-seen and last-seen timestamps."""
    return profile_json_schema(data.fetches(spark, data_dir))


def polling_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed's observed polling interval and a recommended one based on its rate of new posts."""
    return monitoring.compute_polling_intervals(
        monitoring.compute_turnover(data.fetches(spark, data_dir))
    )


def subscription_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per URL on duplicate subscriptions, feeds with no successful download, and unsubscribed feeds."""
    subscriptions = get_valid_subscriptions(data.subscription_files(spark, data_dir))
    attempts = monitoring.get_download_attempts(
        read_table(spark, data_dir, "feed_fetches")
    )
    return monitoring.audit_subscriptions(subscriptions, attempts)
