"""Dictionary curation: detect invalid entries, missing names and common misspellings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from namewatch.entity_types import NOT_ENTITY
from namewatch.functions.numbers import null_to_zero, total
from namewatch.functions.text import (
    has_separator,
    is_letters,
    lowercase,
    written_tokens,
)
from namewatch.operators.dictionary import ENTITY_COLUMNS, Dictionary
from namewatch.operators.matching import find_candidate_mentions, tokenize_posts
from namewatch.operators.posts import (
    CAPTURE_KEY,
    deduplicate_captures,
    is_kept,
    filter_valid_posts,
    post_text,
)
from namewatch.plans.concurrency import repartition_for_parallelism
from namewatch.plans.joins import Lookup, bloom_prefilter
from namewatch.plans.lineage import materialize

# Matches a whole token of three or more letters.
_WORD_TOKEN = r"(?<!\S)\p{L}{3,}+(?!\S)"
_CAPITALISED = r"\A\p{Lu}"


def _is_matchable(name: Column) -> Column:
    return (name != "") & ~has_separator(name)


def _count_posts_per_name(posts: DataFrame, name_lookup: Lookup) -> DataFrame:
    """Return (name, n_posts) for each mentioned name in `name_lookup`. May include a few false positives."""
    candidate_mentions = find_candidate_mentions(posts, name_lookup, "post_id")
    return candidate_mentions.groupBy("name").agg(
        F.count_distinct("post_id").alias("n_posts")
    )


def audit_dictionary(posts: DataFrame, dictionary: Dictionary) -> DataFrame:
    """Return each entity's entry count, whether it is matchable, and its name's type, spelling and post counts."""
    entities = dictionary.entities().table
    variant_counts = entities.groupBy("name").agg(
        F.count_distinct("entity_type").alias("n_types"),
        F.count_distinct("entity_name").alias("n_spellings"),
    )
    name_stats = variant_counts.join(
        _count_posts_per_name(posts, dictionary), "name", "left"
    )
    return (
        dictionary.derive(name_stats)
        .join(entities)
        .select(
            *ENTITY_COLUMNS,
            "copies",
            "n_types",
            "n_spellings",
            _is_matchable(F.col("name")).alias("matchable"),
            null_to_zero("n_posts").alias("n_posts"),
        )
    )


def find_common_word_entries(
    posts: DataFrame,
    dictionary: Dictionary,
    min_occurrences: int = 10,
    min_percent: int = 75,
) -> DataFrame:
    """Find names listed with uppercase letters that appear in lowercase in at least `min_percent` of occurrences.

    Matching is case-insensitive, so an acronym such as IT matches every "it". Output columns: name, entries
    (dictionary rows with uppercase letters), occurrences (across all valid post rows) and uncapitalised.
    """
    raw_tokens = filter_valid_posts(posts).select(
        F.explode(written_tokens(post_text())).alias("written")
    )
    capitalised_entries = dictionary.table.filter(F.col("entity_name") != F.col("name"))
    capitalised_lookup = dictionary.derive(
        capitalised_entries.groupBy("name").agg(F.count("*").alias("entries"))
    )
    common_words = (
        capitalised_lookup.screen(raw_tokens.withColumn("name", lowercase("written")))
        .groupBy("name")
        .agg(
            F.count("*").alias("occurrences"),
            F.count_if(F.col("written") == F.col("name")).alias("uncapitalised"),
        )
        .filter(F.col("occurrences") >= min_occurrences)
        .filter(100 * F.col("uncapitalised") >= min_percent * F.col("occurrences"))
    )
    return capitalised_lookup.join(common_words).select(
        "name", "entries", "occurrences", "uncapitalised"
    )


def evaluate_dictionary_accuracy(
    labels: DataFrame, dictionary: Dictionary
) -> DataFrame:
    """Compute the dictionary's precision and recall per entity type against a mention_labels table.

    judged: mentions labelled with the type. detected: labelled single-token mentions of any type that the
    dictionary lists under this type. correct: mentions that are both (true positives).
    """
    label_counts = materialize(
        labels.dropna(subset="true_type")
        .groupBy(lowercase("mention").alias("name"), "true_type")
        .count()
    )
    matchable_entries = dictionary.table.filter(_is_matchable(F.col("name")))
    type_lookup = dictionary.derive(
        matchable_entries.select("name", "entity_type").distinct()
    )
    n = F.col("count")
    predictions = type_lookup.join(label_counts, stored=True).select(
        "entity_type",
        n.alias("detected"),
        F.when(F.col("true_type") == F.col("entity_type"), n).alias("correct"),
    )
    ground_truth = label_counts.select(
        F.col("true_type").alias("entity_type"), n.alias("judged")
    )
    return (
        ground_truth.unionByName(predictions, allowMissingColumns=True)
        .groupBy("entity_type")
        .agg(
            *(
                total(column).alias(column)
                for column in ("judged", "detected", "correct")
            )
        )
        .filter(F.col("entity_type") != NOT_ENTITY)
        .withColumn("precision", F.try_divide("correct", "detected"))
        .withColumn("recall", F.try_divide("correct", "judged"))
    )


def find_candidate_entities(
    posts: DataFrame, dictionary: Dictionary, min_posts: int = 3, min_percent: int = 60
) -> DataFrame:
    """Find recurring out-of-dictionary words that are capitalised in at least `min_percent` of occurrences.

    The first pass only counts occurrences. Distinct post and feed counts are far more expensive, so the
    second pass computes them only for the few words that meet the capitalisation threshold.
    """
    words = F.regexp_extract_all(post_text(), F.lit(_WORD_TOKEN), 0)
    spelling_counts = (
        deduplicate_captures(posts.select(*CAPTURE_KEY, "title", "selftext"))
        .filter(is_kept())
        .select(F.explode(words).alias("written"))
        .groupBy("written")
        .count()
    )
    capitalised_count = F.when(
        F.col("written").rlike(_CAPITALISED), F.col("count")
    ).otherwise(0)
    candidates = materialize(
        spelling_counts.groupBy(lowercase("written").alias("name"))
        .agg(
            F.sum("count").alias("occurrences"),
            F.sum(capitalised_count).alias("capitalised"),
        )
        .filter(F.col("occurrences") >= min_posts)
        .filter(100 * F.col("capitalised") >= min_percent * F.col("occurrences"))
        .join(dictionary.table.select("name").distinct(), "name", "left_anti")
    )
    occurrences = filter_valid_posts(posts).select(
        "post_id", "feed_url", F.explode(words).alias("written")
    )
    distinct_counts = (
        Lookup(candidates, "name")
        .screen(occurrences.withColumn("name", lowercase("written")))
        .groupBy("name")
        .agg(
            F.count_distinct("post_id").alias("n_posts"),
            F.count_distinct("feed_url").alias("n_feeds"),
        )
        .filter(F.col("n_posts") >= min_posts)
    )
    return candidates.join(distinct_counts, "name").withColumnRenamed("name", "token")


def find_misspellings(
    posts: DataFrame, dictionary: Dictionary, min_name_length: int = 6
) -> DataFrame:
    """Return (word, name, n_posts) for each unknown word at Levenshtein distance 1 from a dictionary name.

    The search runs over the distinct vocabulary; posts are then counted only for the matched words.
    """
    names = dictionary.table.select("name").distinct()
    length = F.length("name")
    unknown_words = materialize(
        tokenize_posts(posts)
        .filter(
            length.between(min_name_length - 1, names.agg(F.max(length) + 1).scalar())
        )
        .distinct()
        .join(names, "name", "left_anti")
    ).filter(is_letters(F.col("name")))

    name_hashes = _with_deletion_hashes(
        repartition_for_parallelism(names.filter(length >= min_name_length), "name"),
        "name",
    )
    word_hashes = _with_deletion_hashes(
        unknown_words.withColumnRenamed("name", "word"), "word"
    )
    pairs = materialize(
        bloom_prefilter(word_hashes, name_hashes, "gap")
        # Force a sort-merge join: Spark's size estimate ignores the explode and could trigger a broadcast.
        .join(name_hashes.hint("merge"), "gap")
        .filter(F.levenshtein("word", "name") == 1)
        .select("word", "name")
        .distinct()
    )
    misspelling_lookup = Lookup(pairs.select(F.col("word").alias("name")), "name")
    return pairs.join(
        _count_posts_per_name(posts, misspelling_lookup).withColumnRenamed(
            "name", "word"
        ),
        "word",
    )


def _with_deletion_hashes(df: DataFrame, column: str) -> DataFrame:
    """Explode each string into one row per deletion of zero or one character, hashing the remainder as `gap`.

    Two strings share a (prefix, suffix) if and only if their edit distance is at most 1. This join key therefore
    has no false negatives, and the number of strings per key is bounded by the alphabet size.
    """
    text, offset = F.col(column), F.col("cut")
    deletion_hash = F.xxhash64(
        offset, F.left(text, offset), F.substr(text, offset + F.col("width") + 1)
    )
    return (
        df.withColumn("width", F.explode(F.lit([0, 1])))
        .withColumn(
            "cut", F.explode(F.sequence(F.lit(0), F.length(text) - F.col("width")))
        )
        .select(column, deletion_hash.alias("gap"))
    )
