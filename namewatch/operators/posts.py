"""Post validation, length statistics and capture deduplication.

A post is any row with `title` and `selftext`. In the archive, a capture is identified by (post_id, fetched_at);
rows that share this key are duplicates.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from namewatch.functions.numbers import safe_int_divide, total
from namewatch.functions.text import has_content, utf16_length
from namewatch.plans.joins import Lookup
from namewatch.plans.lineage import materialize
from namewatch.plans.ordering import latest_per_group

CAPTURE_KEY = ("post_id", "fetched_at")


def _field(post: Column | None, name: str) -> Column:
    return F.col(name) if post is None else post[name]


def has_title(post: Column | None = None) -> Column:
    """Check whether the row, or the struct `post`, has a non-empty title. Whitespace-only titles count."""
    title = _field(post, "title")
    return title.isNotNull() & (title != "")


def is_kept(post: Column | None = None) -> Column:
    """Check whether the row, or the struct `post`, is valid: it has a title and a non-blank body."""
    body = _field(post, "selftext")
    return has_title(post) & body.isNotNull() & has_content(body)


def post_length(post: Column | None = None) -> Column:
    """Return the combined length of the untrimmed title and body in UTF-16 code units."""
    return utf16_length(_field(post, "title")) + utf16_length(_field(post, "selftext"))


def post_text() -> Column:
    """Return the text used for entity matching: the title and body joined by a space."""
    return F.concat("title", F.lit(" "), "selftext")


def filter_valid_posts(posts: DataFrame) -> DataFrame:
    """Drop posts that have no title or no body text."""
    return posts.filter(is_kept())


def unpivot_text_fields(posts: DataFrame) -> DataFrame:
    """Unpivot each valid capture into two rows, with `field` ('title' or 'selftext') and its `text`."""
    fields = F.create_map(F.lit("title"), "title", F.lit("selftext"), "selftext")
    return filter_valid_posts(posts).select(
        *CAPTURE_KEY, F.explode(fields).alias("field", "text")
    )


def deduplicate_captures(posts: DataFrame) -> DataFrame:
    """Return one row per capture. Duplicates are detected by key first, so only their text is shuffled."""
    keyed = posts.withColumn("_capture", F.xxhash64(*CAPTURE_KEY))
    duplicate_keys = Lookup(
        materialize(keyed.groupBy("_capture").count().filter(F.col("count") > 1)),
        "_capture",
    )
    deduplicated = duplicate_keys.restrict(keyed).dropDuplicates(list(CAPTURE_KEY))
    return duplicate_keys.exclude(keyed).unionByName(deduplicated).drop("_capture")


def get_latest_captures(posts: DataFrame) -> DataFrame:
    """Return the latest capture of each post, whether or not it is valid."""
    return latest_per_group(posts, ["post_id"], ["fetched_at"])


def compute_feed_post_statistics(posts: DataFrame) -> DataFrame:
    """Compute each feed's row count, dropped rows by reason, and total and mean length of valid posts."""
    counts = posts.groupBy("feed_url").agg(
        F.count("*").alias("n_posts"),
        F.count_if(~has_title()).alias("no_title"),
        F.count_if(has_title() & ~is_kept()).alias("no_body"),
        F.count_if(is_kept()).alias("posts_kept"),
        total(F.when(is_kept(), post_length())).alias("total_chars"),
    )
    return counts.withColumn(
        "avg_chars", safe_int_divide(F.col("total_chars"), F.col("posts_kept"))
    )
