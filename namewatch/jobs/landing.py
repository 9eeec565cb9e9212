"""Load fetches into a table of valid posts and a quarantine table of rejects, both partitioned by fetch day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from namewatch.functions.times import utc_date
from namewatch.operators.listings import (
    extract_listing_posts,
    extract_listing_rejects,
    parse_listings,
    with_post_counts,
)
from namewatch.operators.posts import filter_valid_posts
from namewatch.plans.lineage import materialize
from namewatch.storage.store import Store

PARTITION_COLUMN = "fetch_day"


def land_fetches(fetches: DataFrame, path: str) -> None:
    """Load complete days of fetches, overwriting the partitions for those days and leaving the others unchanged."""
    fetch_columns = ["fetch_id", "url", "fetched_at", PARTITION_COLUMN]
    dated_fetches = fetches.withColumn(PARTITION_COLUMN, utc_date("fetched_at")).select(
        *fetch_columns, "body"
    )
    listings = materialize(parse_listings(dated_fetches).dropDuplicates(["fetch_id"]))
    totals = (
        with_post_counts(listings)
        .groupBy(PARTITION_COLUMN)
        .agg(
            F.count("*").alias("fetches"),
            F.count_if(~F.col("downloaded")).alias("fetches_failed"),
            F.sum(F.col("posts_parsed") - F.col("posts_kept")).alias("posts_filtered"),
        )
    )
    outputs = {
        "posts": filter_valid_posts(extract_listing_posts(listings, *fetch_columns)),
        "quarantine": extract_listing_rejects(listings, *fetch_columns),
    }

    store = Store(fetches.sparkSession, path)
    days = [
        row[PARTITION_COLUMN]
        for row in store.upsert("totals", totals, [PARTITION_COLUMN])
        .select(PARTITION_COLUMN)
        .collect()
    ]
    for table, df in outputs.items():
        store.replace_partitions(
            table, df.hint("rebalance", PARTITION_COLUMN), PARTITION_COLUMN, days
        )
    store.commit()


def reconcile(spark: SparkSession, path: str) -> DataFrame:
    """Return each loaded day's fetch and filter totals alongside the actual row counts of both output tables."""
    store = Store(spark, path)
    daily_totals = store.read("totals")
    for table, column in (("posts", "posts_written"), ("quarantine", "quarantined")):
        daily_totals = daily_totals.join(
            store.read(table).groupBy(PARTITION_COLUMN).agg(F.count("*").alias(column)),
            PARTITION_COLUMN,
            "left",
        )
    return daily_totals.fillna(0).select(
        PARTITION_COLUMN,
        "fetches",
        "fetches_failed",
        "posts_written",
        "posts_filtered",
        "quarantined",
    )
