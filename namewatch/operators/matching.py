"""Find dictionary names in text using case-insensitive whole-token matching.

Text is tokenised and checked against the dictionary map-side, so only narrow rows for the matches are
shuffled. Attached punctuation prevents a match and multi-word names never match; see
`namewatch.operators.phrases` for matchers without these limitations.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from namewatch.functions.text import (
    items_after,
    items_before,
    lowercase,
    tokens,
    written_tokens,
)
from namewatch.operators.dictionary import ENTITY_COLUMNS, Dictionary
from namewatch.operators.posts import (
    CAPTURE_KEY,
    is_kept,
    filter_valid_posts,
    get_latest_captures,
    post_text,
)
from namewatch.plans.joins import Lookup

# Sentinel `name` that represents the post itself. Tokens are never empty, so it cannot collide with one.
POST_MARKER = ""


def tokenize_posts(posts: DataFrame, *keep_cols: Column | str) -> DataFrame:
    """Return one row per distinct lowercased token in each valid post, with `keep_cols` and `name`."""
    return filter_valid_posts(posts).select(
        *keep_cols, F.explode(F.array_distinct(tokens(post_text()))).alias("name")
    )


def find_candidate_mentions(
    posts: DataFrame, name_lookup: Lookup, *keep_cols: Column | str
) -> DataFrame:
    """Return candidate `mentions` from the `Lookup.screen` prefilter. Very large lookups allow a few false positives.

    Use this when the caller aggregates the rows and then joins them with the lookup anyway.
    """
    return name_lookup.screen_items(
        filter_valid_posts(posts), tokens(post_text()), *keep_cols
    )


def mentions(
    posts: DataFrame, name_lookup: Lookup, *keep_cols: Column | str
) -> DataFrame:
    """Return one row per distinct matched name in each valid post, with `keep_cols` and `name`."""
    return name_lookup.confirm(find_candidate_mentions(posts, name_lookup, *keep_cols))


def find_distinct_post_names(posts: DataFrame, name_lookup: Lookup) -> DataFrame:
    """Return the distinct (post_id, name) pairs across all valid captures of each post."""
    return mentions(posts, name_lookup, "post_id").distinct()


def detections(posts: DataFrame, dictionary: Dictionary, *keep_cols: str) -> DataFrame:
    """Return one row per valid post and matching dictionary row, with `keep_cols` and the entity columns."""
    return dictionary.join(
        find_candidate_mentions(posts, dictionary, *keep_cols)
    ).select(*keep_cols, *ENTITY_COLUMNS)


def find_mentions_with_markers(
    posts: DataFrame, name_lookup: Lookup, *keep_cols: Column | str
) -> DataFrame:
    """Return `mentions` plus one `POST_MARKER` row for every post, valid or not.

    This lets a single pass over the text also account for posts with no matches.
    """
    marked_tokens = F.array_append(
        tokens(F.when(is_kept(), post_text()).otherwise("")), POST_MARKER
    )
    marker_df = posts.sparkSession.range(1, numPartitions=1).select(
        F.lit(POST_MARKER).alias("name")
    )
    lookup_with_marker = name_lookup.derive(
        name_lookup.table.select("name").unionByName(marker_df)
    )
    return lookup_with_marker.confirm(
        lookup_with_marker.screen_items(posts, marked_tokens, *keep_cols)
    )


def tag_captures(posts: DataFrame, name_lookup: Lookup, *keep_cols: str) -> DataFrame:
    """Return one narrow row per capture, with its key, `keep_cols`, row count (`copies`) and matched `names` array."""
    is_marker = F.col("name") == POST_MARKER
    return (
        find_mentions_with_markers(posts, name_lookup, *CAPTURE_KEY, *keep_cols)
        .groupBy(*CAPTURE_KEY, *keep_cols)
        .agg(
            F.count_if(is_marker).alias("copies"),
            F.sort_array(F.collect_set(F.when(~is_marker, F.col("name")))).alias(
                "names"
            ),
        )
    )


def current_posts(posts: DataFrame, name_lookup: Lookup, *keep_cols: str) -> DataFrame:
    """Return the latest `tag_captures` row for each post. Tagging runs first to avoid shuffling text."""
    return get_latest_captures(
        tag_captures(posts, name_lookup, *keep_cols).drop("copies")
    )


def tokenize_with_context(
    df: DataFrame, text: Column | str, context_size: int, *keep_cols: str
) -> DataFrame:
    """Explode `text` into one row per token, with up to `context_size` tokens on either side.

    Output columns: `keep_cols`, token_no, name (lowercased), written (original case), and the arrays before and after.
    """
    position = F.col("token_no")
    return (
        df.select(*keep_cols, written_tokens(text).alias("tokens"))
        # With an inner explode, Spark would infer a non-empty filter that tokenises every text again.
        .select("*", F.posexplode_outer("tokens").alias("token_no", "written"))
        .filter(position.isNotNull())
        .select(
            *keep_cols,
            "token_no",
            lowercase("written").alias("name"),
            "written",
            items_before("tokens", position, context_size).alias("before"),
            items_after("tokens", position, context_size).alias("after"),
        )
    )


def find_mentions_with_context(
    posts: DataFrame, name_lookup: Lookup, context_size: int = 5
) -> DataFrame:
    """Return every occurrence of a name in each distinct capture, using the `tokenize_with_context` schema."""
    return name_lookup.restrict(
        tokenize_with_context(
            filter_valid_posts(posts), post_text(), context_size, *CAPTURE_KEY
        )
    ).distinct()
