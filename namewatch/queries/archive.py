"""Filtering, matching, counting and ranking over the archive of posts."""

from pyspark.sql import DataFrame, SparkSession

from namewatch.operators import counting, history, matching, phrases
from namewatch.operators.posts import (
    CAPTURE_KEY,
    deduplicate_captures,
    compute_feed_post_statistics,
    filter_valid_posts,
    post_length,
)
from namewatch.operators.ranking import DEFAULT_TOP_K, validate_top_k, rank_entities
from namewatch.operators.reports import build_top_k_report
from namewatch.queries import data
from namewatch.sources.tables import read_table, read_text_table


def filter_empty_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the posts that have both a title and body text, with their length."""
    valid_posts = filter_valid_posts(read_table(spark, data_dir, "posts"))
    return valid_posts.select(
        *CAPTURE_KEY, "title", "selftext", post_length().alias("n_chars")
    )


def post_stats_per_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-feed row counts, filtered counts by reason, and length statistics for valid posts."""
    return compute_feed_post_statistics(read_table(spark, data_dir, "posts"))


def post_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct tokens of each capture, as used for matching."""
    captures = deduplicate_captures(
        data.posts(spark, data_dir).select(*CAPTURE_KEY, "title", "selftext")
    )
    return matching.tokenize_posts(captures, *CAPTURE_KEY).withColumnRenamed(
        "name", "token"
    )


def detect_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per valid post and matching dictionary row."""
    return matching.detections(
        data.posts(spark, data_dir), data.entities(spark, data_dir), *CAPTURE_KEY
    )


def entity_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all detected entities by detection count."""
    dictionary = data.entities(spark, data_dir)
    return rank_entities(
        counting.count_entities(data.posts(spark, data_dir), dictionary), dictionary
    )


def top_k_entities(
    spark: SparkSession, data_dir: str, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the `k` most frequent entities, with their formatted report lines."""
    validate_top_k(k)
    return build_top_k_report(
        counting.count_entities(
            data.posts(spark, data_dir), data.entities(spark, data_dir)
        ),
        k,
    )


def count_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detections per entity type, and their total."""
    counts = counting.count_entities(
        data.posts(spark, data_dir), data.entities(spark, data_dir)
    )
    return counting.count_types(counts)


def type_hierarchy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up detection counts from entity types to type families and a grand total."""
    return counting.roll_up_types(
        data.posts(spark, data_dir), data.entities(spark, data_dir)
    )


def count_gazetteer_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank entities using the gazetteer, which may be too large to broadcast and contains very common words."""
    dictionary = data.gazetteer(spark, data_dir)
    return rank_entities(
        counting.count_entities(data.posts(spark, data_dir), dictionary), dictionary
    )


def as_of_entity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count entities using the gazetteer as of each capture time, so later edits cannot change the counts."""
    gazetteer = read_table(spark, data_dir, "gazetteer")
    edits = read_table(spark, data_dir, "gazetteer_edits")
    return history.count_entities_as_of_capture(
        data.posts(spark, data_dir), gazetteer, edits
    )


def document_entity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count detections per source in a corpus of long plain-text documents."""
    documents = read_text_table(spark, data_dir, "documents")
    return counting.count_entities_in_texts(
        documents, "text", data.entities(spark, data_dir), by=["source"]
    )


def latest_version_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank entities using the latest version of each post, alongside the raw count that includes duplicates."""
    dictionary = data.entities(spark, data_dir)
    return rank_entities(
        counting.count_current_posts(data.posts(spark, data_dir), dictionary),
        dictionary,
    )


def entity_occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count every occurrence of each name in titles and in bodies, including repeats within a post."""
    return counting.count_occurrences(
        data.posts(spark, data_dir), data.entities(spark, data_dir)
    )


def whole_word_entity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count whole-word matches, including multi-word names and names next to punctuation."""
    return phrases.count_whole_words(
        data.posts(spark, data_dir), data.entities(spark, data_dir)
    )


def longest_match_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find non-overlapping spans of gazetteer names in each capture using leftmost-longest matching."""
    return phrases.find_longest_spans(
        data.posts(spark, data_dir), data.gazetteer(spark, data_dir)
    )
