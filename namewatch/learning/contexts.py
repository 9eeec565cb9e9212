"""Use adjacent words to build context vectors for known names and to discover new names."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from namewatch.functions.text import strip_punctuation, tokens
from namewatch.learning.features import word_beside
from namewatch.learning.vectors import find_nearest_neighbours, build_unit_vectors
from namewatch.operators.dictionary import Dictionary
from namewatch.operators.matching import find_mentions_with_context
from namewatch.operators.posts import (
    CAPTURE_KEY,
    deduplicate_captures,
    filter_valid_posts,
    post_text,
)
from namewatch.plans.joins import Lookup
from namewatch.plans.lineage import materialize
from namewatch.storage.store import Store

# Contexts are hashed into this many dimensions, which bounds the vector size even for the most common name.
VECTOR_DIMENSIONS = 4096

# A context indicates a type once this many known names of that type occur in it, making up this share of its uses.
_CONTEXT_MIN_NAMES = 3
_CONTEXT_MIN_SHARE = 0.25
# A word is a candidate once it occurs in this many contexts of a type, making up this share of its context occurrences.
_WORD_MIN_CONTEXTS = 2
_WORD_MIN_SHARE = 0.2
# Each iteration accepts the candidates with at least this fraction of the top candidate's context count.
_DOMINANT_TYPE_SHARE = 0.5
# A new name must start with a letter and must not be a possessive.
_NAME_LIKE = r"\A\p{L}\S*+(?<!'s)"


def _context_after(word: Column | str) -> Column:
    """Build the context pattern for the position after a word, such as 'in _'."""
    return F.concat(word, F.lit(" _"))


def _context_before(word: Column | str) -> Column:
    """Build the context pattern for the position before a word, such as '_ city'."""
    return F.concat(F.lit("_ "), word)


def name_vectors(
    posts: DataFrame, dictionary: Dictionary, min_posts: int = 10
) -> DataFrame:
    """Return a `build_unit_vectors` row of adjacent-word TF-IDF weights for each name in at least `min_posts` posts."""
    contexts = F.array(_context_after(word_beside(-1)), _context_before(word_beside(1)))
    mentions = materialize(
        find_mentions_with_context(posts, dictionary, 1).select(
            "name", "post_id", contexts.alias("contexts")
        )
    )
    frequent_names = (
        mentions.groupBy("name")
        .agg(F.count_distinct("post_id").alias("n"))
        .filter(F.col("n") >= min_posts)
    )
    eligible = Lookup(frequent_names.select("name"), "name")
    term_counts = materialize(
        eligible.restrict(mentions)
        .select("name", F.explode("contexts").alias("context"))
        .groupBy(
            "name", F.pmod(F.xxhash64("context"), VECTOR_DIMENSIONS).alias("dimension")
        )
        .count()
    )
    # Dampen the IDF of very rare contexts: a context unique to one name carries no similarity signal.
    doc_freq = F.count("*")
    idf = F.log1p(eligible.size.rows / doc_freq) * doc_freq / (doc_freq + 2)
    weighted = term_counts.join(
        F.broadcast(term_counts.groupBy("dimension").agg(idf.alias("rarity"))),
        "dimension",
    )
    return build_unit_vectors(
        weighted, "name", F.col("dimension"), F.log1p("count") * F.col("rarity")
    )


def find_similar_names(
    posts: DataFrame, dictionary: Dictionary, path: str, k: int = 5
) -> DataFrame:
    """Store `name_vectors` at `path` and return the `k` nearest neighbours as (name, rank, neighbour, similarity)."""
    store = Store(posts.sparkSession, path)
    vectors = store.replace("name_vectors", name_vectors(posts, dictionary))
    store.commit()
    return find_nearest_neighbours(vectors, k).toDF(
        "name", "rank", "neighbour", "similarity"
    )


def expand_dictionary(posts: DataFrame, dictionary: Dictionary) -> DataFrame:
    """Bootstrap new names from words in contexts typical of known names, across all deduplicated valid captures.

    Each iteration accepts only the best-supported candidates and adds them to the seeds before rescoring the rest.
    Iteration stops when no candidate is accepted. The posts are read only once.

    Columns: name, entity_type, iteration (1-based), n_contexts (number of typical contexts it occurs in), occurrences
    and confidence (the share of its context occurrences that are typical).
    """
    word_contexts = _count_word_contexts(
        filter_valid_posts(
            deduplicate_captures(posts.select(*CAPTURE_KEY, "title", "selftext"))
        )
    )
    context_totals = materialize(
        word_contexts.groupBy("context")
        .agg(F.sum("n").alias("total"))
        .filter(F.col("total") >= _CONTEXT_MIN_NAMES)
    )
    dictionary_words = dictionary.table.select(
        F.explode(F.split("name", r"\s+")).alias("name")
    ).distinct()
    unknown_words = (
        word_contexts.groupBy("name")
        .agg(F.sum("n").alias("total"))
        .join(dictionary_words, "name", "left_anti")
    )
    word_totals = materialize(unknown_words.filter(F.col("name").rlike(_NAME_LIKE)))

    seeds = dictionary.table.select("name", "entity_type").distinct()
    accepted = None
    for iteration in count(1):
        known_names = (
            seeds if accepted is None else seeds.union(accepted.select(*seeds.columns))
        )
        typed_contexts = _find_dominant_type(
            word_contexts, Lookup(known_names, "name"), context_totals, "context"
        )
        typed_contexts = typed_contexts.filter(
            (F.col("partners") >= _CONTEXT_MIN_NAMES)
            & (F.col("share") >= _CONTEXT_MIN_SHARE)
        )
        context_lookup = Lookup(
            materialize(typed_contexts.select("context", "entity_type")), "context"
        )
        candidates = materialize(
            _find_dominant_type(word_contexts, context_lookup, word_totals, "name")
            .filter(
                (F.col("partners") >= _WORD_MIN_CONTEXTS)
                & (F.col("share") >= _WORD_MIN_SHARE)
            )
            .join(known_names, "name", "left_anti")
        )
        max_support = candidates.agg(F.max("partners")).first()[0] or 0
        new_names = candidates.filter(
            F.col("partners") >= _DOMINANT_TYPE_SHARE * max_support
        ).withColumn("iteration", F.lit(iteration))
        accepted = (
            new_names if accepted is None else materialize(accepted.union(new_names))
        )
        if not max_support:
            break
    return accepted.select(
        "name",
        "entity_type",
        "iteration",
        F.col("partners").alias("n_contexts"),
        F.shiftright("total", 1).alias("occurrences"),
        F.col("share").alias("confidence"),
    )


def _count_word_contexts(posts: DataFrame) -> DataFrame:
    """Count word-context co-occurrences as (name, context, n). Each word in a bigram is the other's context."""
    words = posts.select(
        F.transform(tokens(post_text()), strip_punctuation).alias("first")
    )
    next_words = F.slice("first", 2, F.array_size("first")).alias("second")
    bigrams = materialize(
        words.select(F.inline(F.arrays_zip("first", next_words)))
        .dropna()
        .groupBy("first", "second")
        .count()
    )
    word_contexts = bigrams.select("second", _context_after("first"), "count").union(
        bigrams.select("first", _context_before("second"), "count")
    )
    return word_contexts.toDF("name", "context", "n")


def _find_dominant_type(
    word_contexts: DataFrame, type_lookup: Lookup, totals: DataFrame, group_key: str
) -> DataFrame:
    """Find the most frequent co-occurring type in `type_lookup` for each word or context (`group_key`).

    `partners` counts the distinct matches of that type, and `share` is their fraction of the group's total count.
    """
    type_counts = (
        type_lookup.join(type_lookup.screen(word_contexts), stored=True)
        .groupBy(group_key, "entity_type")
        .agg(F.sum("n").alias("n"), F.count("*").alias("partners"))
    )
    dominant_types = type_counts.groupBy(group_key).agg(
        F.max(F.struct("n", "partners", "entity_type")).alias("lead")
    )
    return (
        dominant_types.select(group_key, "lead.*")
        .join(totals, group_key)
        .withColumn("share", F.col("n") / F.col("total"))
    )
