"""Matchers that support multi-word entity names.

Texts and names are tokenized in the same way. Candidate phrases are generated only at positions that match
the first token of a name, and only for the lengths of those names, so the cost scales with text length
rather than dictionary size.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from namewatch.functions.text import (
    has_separator,
    lowercase,
    collapse_whitespace,
    tokens,
)
from namewatch.operators.dictionary import ENTITY_COLUMNS, Dictionary
from namewatch.operators.posts import CAPTURE_KEY, unpivot_text_fields
from namewatch.plans.lineage import materialize

# Word characters are Unicode letters, decimal digits and the underscore.
_WORD_CHARACTER = r"[\p{L}\p{Nd}_]"
# Matches a whole word or any other single character.
_SEGMENT_PATTERN = rf"(?s) |{_WORD_CHARACTER}++|."
# Texts with up to this many spans are processed in a single chunk.
_MIN_CHUNK_SIZE = 8


def count_whole_words(posts: DataFrame, dictionary: Dictionary) -> DataFrame:
    """Count entities whose name occurs with no word character directly before or after it.

    Returns the whole-word count `n` and the whole-token count `n_token`.
    """
    adjacent_text = F.concat_ws("", "previous", "next")
    is_token = (F.trim(adjacent_text) == "") & ~has_separator(F.col("phrase"))
    # Duplicate captures match at the same positions, so the match count at any position is the number of copies.
    counts = (
        _find_phrases(posts, dictionary, _split_segments, glue="")
        .filter(~adjacent_text.rlike(_WORD_CHARACTER))
        .groupBy(*CAPTURE_KEY, "phrase", "field", "start", is_token.alias("is_token"))
        .agg(F.count("*").alias("copies"))
        .groupBy(*CAPTURE_KEY, "phrase")
        .agg(
            F.max("copies").alias("n"),
            F.max(F.col("copies") * F.col("is_token").cast("int")).alias("n_token"),
        )
        .groupBy("phrase")
        .agg(F.sum("n").alias("n"), F.sum("n_token").alias("n_token"))
    )
    entities = dictionary.derive(
        dictionary.entities().table.withColumn("phrase", collapse_whitespace("name")),
        "phrase",
    )
    weighted_counts = [
        (F.col(column) * F.col("copies")).alias(column) for column in ("n", "n_token")
    ]
    return entities.join(counts).select(*ENTITY_COLUMNS, *weighted_counts)


def _split_segments(text: str) -> Column:
    return F.regexp_extract_all(
        lowercase(collapse_whitespace(text)), F.lit(_SEGMENT_PATTERN), 0
    )


def find_longest_spans(posts: DataFrame, dictionary: Dictionary) -> DataFrame:
    """Find non-overlapping name spans in the title and body using leftmost-longest matching.

    Columns: post_id, fetched_at, field, start_token, n_tokens and name (tokens joined by single spaces).
    """
    sort_key = F.struct(
        "start_token", (-F.col("n_tokens")).alias("shortness"), "n_tokens", "name"
    )
    spans = (
        _find_phrases(posts, dictionary, tokens, glue=" ")
        .withColumnsRenamed(
            {"start": "start_token", "length": "n_tokens", "phrase": "name"}
        )
        .groupBy(*CAPTURE_KEY, "field")
        .agg(F.sort_array(F.collect_set(sort_key)).alias("spans"))
    )
    return spans.select(
        *CAPTURE_KEY, "field", F.inline(_remove_overlaps(F.col("spans")))
    ).drop("shortness")


def _find_phrases(
    posts: DataFrame,
    dictionary: Dictionary,
    tokenize: Callable[[str], Column],
    glue: str,
) -> DataFrame:
    """Find every token sequence that matches a tokenized name, including overlapping matches.

    Columns: post_id, fetched_at, field, the match's start and length, `phrase` (its tokens joined by `glue`),
    and the `previous` and `next` tokens, which are null at the text boundaries.
    """
    token_count = F.array_size("pieces")
    start = F.col("start")
    length = F.col("length")
    names = materialize(
        dictionary.table.select(tokenize("name").alias("pieces"))
    ).filter(token_count > 0)
    max_length = names.agg(F.max(token_count)).first()[0] or 0
    lengths = names.select(
        F.get("pieces", 0).alias("head"), token_count.alias("length")
    ).distinct()
    first_token_lookup = dictionary.derive(lengths, "head")
    phrase_lookup = dictionary.derive(
        names.select(F.array_join("pieces", glue).alias("phrase")), "phrase"
    )

    token_positions = (
        unpivot_text_fields(posts)
        .select(*CAPTURE_KEY, "field", tokenize("text").alias("pieces"))
        .select("*", F.posexplode_outer("pieces").alias("start", "head"))
    )
    windows = first_token_lookup.screen(token_positions).withColumns(
        {
            "previous": F.get("pieces", start - 1),
            "pieces": F.slice("pieces", start + 1, max_length + 1),
        }
    )
    phrase = F.array_join(F.slice("pieces", 1, length), glue)
    candidates = (
        first_token_lookup.join(windows)
        .filter(length <= token_count)
        .withColumns({"phrase": phrase, "next": F.get("pieces", length)})
    )
    return phrase_lookup.restrict(candidates.drop("head", "pieces"))


def _remove_overlaps(spans: Column) -> Column:
    """Greedily select non-overlapping spans from the sorted spans of one text.

    `aggregate` copies its accumulator at every step. Chunking keeps those copies small for long texts.
    """
    span_count = F.array_size(spans)
    empty_spans = F.slice(spans, 1, 0)
    chunk_size = (F.sqrt(span_count) + _MIN_CHUNK_SIZE).cast("int")

    def make_state(min_start: Column, selected_spans: Column) -> Column:
        return F.struct(min_start.alias("free_from"), selected_spans.alias("taken"))

    def merge_span(acc: Column, span: Column) -> Column:
        next_state = make_state(
            span["start_token"] + span["n_tokens"], F.array_append(acc["taken"], span)
        )
        return F.when(span["start_token"] >= acc["free_from"], next_state).otherwise(
            acc
        )

    def merge_chunk(acc: Column, chunk_start: Column) -> Column:
        return F.aggregate(
            F.slice(spans, chunk_start, chunk_size),
            make_state(acc["free_from"], empty_spans),
            merge_span,
            lambda chunk_acc: make_state(
                chunk_acc["free_from"], F.concat(acc["taken"], chunk_acc["taken"])
            ),
        )

    return F.aggregate(
        F.sequence(F.lit(1), span_count, chunk_size),
        make_state(F.lit(0), empty_spans),
        merge_chunk,
    )["taken"]
