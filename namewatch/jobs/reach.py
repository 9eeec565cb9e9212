"""Daily HyperLogLog sketches of the authors who mention each name, used to estimate reach over longer periods."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from namewatch.functions.times import utc_date, week_start
from namewatch.operators.dictionary import Dictionary
from namewatch.operators.estimates import distinct_sketch
from namewatch.operators.matching import mentions
from namewatch.storage.store import Store

_TABLE = "daily_authors"
_KEY = ["name", "day"]


def add_daily_sketches(posts: DataFrame, dictionary: Dictionary, path: str) -> None:
    """Merge the posts' authors into one sketch per name and post creation date. The merge is idempotent."""
    attributed_posts = posts.dropna(subset=["author", "created_at"])
    sketches = (
        mentions(
            attributed_posts, dictionary, "author", utc_date("created_at").alias("day")
        )
        .groupBy(*_KEY)
        .agg(distinct_sketch("author").alias("authors"))
    )
    store = Store(posts.sparkSession, path)
    joined = store.with_stored(_TABLE, sketches, _KEY, or_empty=sketches.schema)
    merged_sketch = F.coalesce(
        F.hll_union("authors", "stored.authors"), "authors"
    ).alias("authors")
    store.upsert(_TABLE, joined.select(*_KEY, merged_sketch), _KEY)
    store.commit()


def estimate_weekly_reach(spark: SparkSession, path: str) -> DataFrame:
    """Return days with a mention and estimated distinct authors per name and week, using only the stored sketches."""
    daily_sketches = Store(spark, path).read(_TABLE)
    return daily_sketches.groupBy(
        "name", week_start(F.col("day")).alias("week_start")
    ).agg(
        F.count("*").cast("int").alias("active_days"),
        F.hll_sketch_estimate(F.hll_union_agg("authors")).alias("authors"),
    )
