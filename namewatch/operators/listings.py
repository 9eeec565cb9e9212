"""Feed listings: JSON documents whose posts lie at data.children[].data.

A broken child costs only itself, and a broken document only its own posts. Rows with one fetch_id are
copies; they are removed after parsing, when there is much less to shuffle than the raw bodies.

Spark's parser takes a document for invalid if it is nested more than 1,000 deep or has a string of more than 20
million characters. It rounds a number of more than 38 digits.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from namewatch.functions import wording
from namewatch.functions.json_values import JsonValue
from namewatch.functions.numbers import null_to_zero
from namewatch.operators.posts import is_kept, post_length
from namewatch.plans.joins import bloom_prefilter
from namewatch.plans.ordering import latest_per_group

# Sort key that orders fetches chronologically.
FETCH_ORDER = ("fetched_at", "fetch_id")

# Sentinel position for document-level parse errors.
WHOLE_DOCUMENT = -1

# Casting to this schema yields null for missing values and type mismatches.
_CHILDREN_SCHEMA_TEMPLATE = (
    "array<struct<data: struct<id: {0}, title: {0}, selftext: {0}>>>"
)


def get_latest_fetches(fetches: DataFrame) -> DataFrame:
    """Return the latest download attempt for each url, whether or not it succeeded.

    The latest timestamps come from two narrow columns, so older bodies are filtered in the scan and never shuffled.
    """
    latest_fetch_times = fetches.groupBy("url").agg(
        F.max("fetched_at").alias("fetched_at")
    )
    return latest_per_group(
        bloom_prefilter(fetches, latest_fetch_times, "url", "fetched_at"),
        ["url"],
        FETCH_ORDER,
    )


def parse_listings(fetches: DataFrame) -> DataFrame:
    """Parse each row's `body` and replace it with three columns.

    downloaded: whether the body is non-null. fault: the document-level parse error, or null. children: an array
    of (post_id, title, selftext, fault), where `fault` is the child's rejection reason, if any.
    """
    parse_error = F.when(
        F.col("downloaded") & F.col("_document").isNull(), "invalid_json"
    ).when(
        F.col("_listed").isNotNull()
        & ~F.is_variant_null("_listed")
        & F.col("_values").isNull(),
        "children_not_array",
    )
    return (
        fetches.withColumns(
            {
                "downloaded": F.col("body").isNotNull(),
                "_document": F.try_parse_json("body"),
            }
        )
        .withColumn(
            "_listed", F.try_variant_get("_document", "$.data.children", "variant")
        )
        .withColumns(
            {"_values": _cast_children("variant"), "_texts": _cast_children("string")}
        )
        .withColumns(
            {
                "fault": parse_error,
                "children": F.zip_with("_values", "_texts", _parse_child),
            }
        )
        .drop("body", "_document", "_listed", "_values", "_texts")
    )


def _cast_children(field_type: str) -> Column:
    return F.try_variant_get(
        "_listed", "$", _CHILDREN_SCHEMA_TEMPLATE.format(field_type)
    )["data"]


def _parse_child(values: Column, texts: Column) -> Column:
    post_id, title, selftext = (
        JsonValue(values[field], texts[field]) for field in ("id", "title", "selftext")
    )
    parse_error = F.when(
        title.value.isNull() | selftext.value.isNull(), "missing_field"
    ).when(~(title.is_text_like() & selftext.is_text_like()), "wrong_type")
    return F.struct(
        post_id.as_string().alias("post_id"),
        title.text.alias("title"),
        selftext.text.alias("selftext"),
        parse_error.alias("fault"),
    )


def _is_valid_post(child: Column) -> Column:
    return child["fault"].isNull()


def extract_listing_posts(listings: DataFrame, *keep_cols: Column | str) -> DataFrame:
    """Return one row per successfully parsed child, with `keep_cols`, pos, post_id, title and selftext."""
    # With an inner explode, Spark would infer a non-empty filter that parses every body again.
    children = listings.select(
        *keep_cols, F.posexplode_outer("children").alias("pos", "child")
    )
    posts = children.filter(F.col("pos").isNotNull() & _is_valid_post(F.col("child")))
    return posts.select("*", "child.post_id", "child.title", "child.selftext").drop(
        "child"
    )


def extract_listing_rejects(listings: DataFrame, *keep_cols: Column | str) -> DataFrame:
    """Return one row per rejected document or child, with `keep_cols`, pos and reason."""
    child_errors = listings.select(
        *keep_cols, "fault", F.posexplode_outer("children.fault").alias("pos", "reason")
    )
    all_errors = child_errors.withColumns(
        {
            "pos": F.coalesce("pos", F.lit(WHOLE_DOCUMENT)),
            "reason": F.coalesce("fault", "reason"),
        }
    )
    return all_errors.filter(F.col("reason").isNotNull()).drop("fault")


def listed_post_ids() -> Column:
    """Return the distinct post ids in a parsed listing."""
    return F.array_distinct(
        F.array_compact(F.filter("children", _is_valid_post)["post_id"])
    )


def with_post_counts(listings: DataFrame) -> DataFrame:
    """Replace `children` with posts_parsed, posts_kept, kept_chars and children_rejected."""

    def size_or_zero(column: str) -> Column:
        return null_to_zero(F.array_size(column)).cast("long")

    total_chars = F.aggregate(
        "_kept", F.lit(0).cast("long"), lambda acc, post: acc + post_length(post)
    )
    counts = {
        "posts_parsed": size_or_zero("_posts"),
        "posts_kept": size_or_zero("_kept"),
        "kept_chars": null_to_zero(total_chars),
        "children_rejected": size_or_zero("children") - size_or_zero("_posts"),
    }
    return (
        listings.withColumn("_posts", F.filter("children", _is_valid_post))
        .withColumn("_kept", F.filter("_posts", is_kept))
        .withColumns(counts)
        .drop("children", "_posts", "_kept")
    )


def parse_fetched_posts(fetches: DataFrame) -> DataFrame:
    """Parse the posts of each distinct fetch into fetch_id, pos, url, post_id, title and selftext."""
    posts = extract_listing_posts(parse_listings(fetches), "fetch_id", "url")
    return posts.select(
        "fetch_id", "pos", "url", "post_id", "title", "selftext"
    ).distinct()


def parse_named_listings(listings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse (name, body) rows, such as saved listings, into posts and (message, n) warnings. `url` is optional."""
    url = F.col("url") if "url" in listings.columns else F.lit(None)
    parsed = parse_listings(
        listings.withColumn("url", F.coalesce(url, F.lit(wording.UNKNOWN_URL)))
    )
    message = F.format_string(wording.PARSE_FAILED, "name", "url").alias("message")
    warnings = (
        extract_listing_rejects(parsed, message)
        .groupBy("message")
        .agg(F.count("*").alias("n"))
    )
    return extract_listing_posts(parsed, "name", "url"), warnings


def extract_fetch_rejects(fetches: DataFrame) -> DataFrame:
    """Return the parse failures of each distinct fetch as fetch_id, pos, url and reason."""
    rejects = extract_listing_rejects(parse_listings(fetches), "fetch_id", "url")
    return rejects.select("fetch_id", "pos", "url", "reason").distinct()
