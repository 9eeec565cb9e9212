"""Detection counts per entity and per entity type.

An entity's count is the number of posts containing its name times its number of dictionary entries, regardless
of how often the name occurs within a post. Posts are aggregated by name before multiplying, so neither a very
common name nor a heavily duplicated dictionary entry causes a large join.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from namewatch.entity_types import PARENT_TYPES, TOTAL
from namewatch.functions.numbers import null_to_zero, total
from namewatch.functions.text import tokens
from namewatch.operators.dictionary import ENTITY_COLUMNS, Dictionary
from namewatch.operators.matching import find_candidate_mentions, tag_captures
from namewatch.operators.posts import (
    CAPTURE_KEY,
    filter_valid_posts,
    get_latest_captures,
)
from namewatch.plans.joins import Lookup
from namewatch.plans.lineage import materialize


def count_names(
    posts: DataFrame, names: Lookup, by: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """Count `find_candidate_mentions` rows per `by` columns and name, as `n`. Pass the result to `to_entities`."""
    candidates = find_candidate_mentions(
        posts, names, *by, *([weight] if weight else [])
    )
    return candidates.groupBy(*by, "name").agg(
        (F.sum(weight) if weight else F.count("*")).alias("n")
    )


def to_entities(
    name_counts: DataFrame,
    dictionary: Dictionary,
    count_cols: Sequence[str] = ("n",),
    also: Sequence[str] = (),
) -> DataFrame:
    """Convert per-name rows to per-entity rows, multiplying `count_cols` by each entity's dictionary entry count.

    `also` lists additional dictionary columns that distinguish otherwise identical entities, such as source folder.
    """
    joined = dictionary.entities(*also).join(name_counts)
    passthrough_columns = name_counts.drop("name", *count_cols).columns
    scaled_counts = [
        (F.col(count_col) * F.col("copies")).alias(count_col)
        for count_col in count_cols
    ]
    return joined.select(*also, *passthrough_columns, *ENTITY_COLUMNS, *scaled_counts)


def count_entities(
    posts: DataFrame,
    dictionary: Dictionary,
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Count detections in valid posts as (*by, entity_type, entity_name, n), weighted by `weight` if given."""
    return to_entities(count_names(posts, dictionary, by, weight), dictionary)


def count_entities_in_texts(
    df: DataFrame, text_col: str, dictionary: Dictionary, by: Sequence[str] = ()
) -> DataFrame:
    """Count entities in a plain-text column, like `count_entities` but without title handling or post filtering."""
    candidates = dictionary.screen_items(df, tokens(text_col), *by)
    return to_entities(
        candidates.groupBy(*by, "name").agg(F.count("*").alias("n")), dictionary
    )


def count_types(entity_counts: DataFrame) -> DataFrame:
    """Sum entity counts per detected type and add a grand total row, even when the total is 0."""
    labels = F.array_distinct(F.array("entity_type", F.lit(TOTAL)))
    exploded = entity_counts.select(F.explode(labels).alias("entity_type"), "n")
    return (
        _with_placeholder_row(exploded, entity_type=TOTAL)
        .groupBy("entity_type")
        .agg(total("n").alias("n"))
    )


def roll_up_types(posts: DataFrame, dictionary: Dictionary) -> DataFrame:
    """Count detections, distinct entities and distinct posts per type, per type family and overall."""
    entity_type = F.col("entity_type")
    parent_types = F.create_map(
        *(F.lit(name) for pair in PARENT_TYPES.items() for name in pair)
    )
    tiers = {
        "type": entity_type,
        "family": F.coalesce(F.try_element_at(parent_types, entity_type), entity_type),
        "all": F.lit(TOTAL),
    }
    nodes = F.array(
        *(
            F.struct(F.lit(tier).alias("tier"), node.alias("node"))
            for tier, node in tiers.items()
        )
    )
    name_nodes = (
        dictionary.entities()
        .table.select("name", "copies", F.inline(nodes))
        .groupBy("name", "tier", "node")
        .agg(F.sum("copies").alias("copies"), F.count("*").alias("entities"))
    )
    lookup = dictionary.derive(name_nodes)
    post_name_counts = materialize(count_names(posts, dictionary, ["post_id"]))
    node_name_counts = lookup.join(
        post_name_counts.groupBy("name").agg(F.sum("n").alias("n"))
    )
    node_post_counts = (
        lookup.join(post_name_counts, stored=True)
        .groupBy("tier", "node")
        .agg(F.count_distinct("post_id").alias("posts"))
    )
    combined = _with_placeholder_row(
        node_name_counts.unionByName(node_post_counts, allowMissingColumns=True),
        tier="all",
        node=TOTAL,
    )
    return combined.groupBy("tier", "node").agg(
        total(F.col("n") * F.col("copies")).alias("n"),
        total("entities").alias("n_entities"),
        total("posts").alias("n_posts"),
    )


def _with_placeholder_row(df: DataFrame, **values: str) -> DataFrame:
    """Append a row with the given values and nulls elsewhere, so its group exists even when the input is empty."""
    placeholder = df.sparkSession.range(1, numPartitions=1).select(
        *(F.lit(value).alias(name) for name, value in values.items())
    )
    return df.unionByName(placeholder, allowMissingColumns=True)


def count_current_posts(posts: DataFrame, dictionary: Dictionary) -> DataFrame:
    """Count posts whose latest capture mentions each detected entity (`n`), alongside the raw count (`n_raw`)."""
    captures = materialize(tag_captures(posts, dictionary))

    def aggregate_by_name(df: DataFrame, agg_expr: Column) -> DataFrame:
        return (
            df.select("copies", F.explode("names").alias("name"))
            .groupBy("name")
            .agg(agg_expr)
        )

    raw_counts = aggregate_by_name(captures, F.sum("copies").alias("n_raw"))
    current_counts = aggregate_by_name(
        get_latest_captures(captures), F.count("*").alias("n")
    )
    joined = raw_counts.join(current_counts, "name", "left").withColumn(
        "n", null_to_zero("n")
    )
    return to_entities(joined, dictionary, ["n_raw"]).select(
        *ENTITY_COLUMNS, "n", "n_raw"
    )


def count_occurrences(posts: DataFrame, dictionary: Dictionary) -> DataFrame:
    """Return each name's matching row count, title and body occurrence counts, and maximum occurrences per row."""
    fields = filter_valid_posts(posts).select(
        *CAPTURE_KEY, F.posexplode(F.array("title", "selftext")).alias("field", "text")
    )
    hits = dictionary.restrict(
        fields.select(
            *CAPTURE_KEY,
            "field",
            F.posexplode(tokens("text")).alias("token_no", "name")
        )
    )
    # Duplicate rows of a capture match at the same positions, so hits / distinct positions gives the row count.
    per_capture = hits.groupBy(*CAPTURE_KEY, "name").agg(
        F.count_if(F.col("field") == 0).alias("title_hits"),
        F.count_if(F.col("field") == 1).alias("body_hits"),
        F.array_size(F.collect_set(2 * F.col("token_no") + F.col("field")))
        .cast("long")
        .alias("places"),
    )
    row_count = F.call_function(
        "div", F.col("title_hits") + F.col("body_hits"), F.col("places")
    )
    return per_capture.groupBy("name").agg(
        F.sum(row_count).alias("n_rows"),
        F.sum("title_hits").alias("title_hits"),
        F.sum("body_hits").alias("body_hits"),
        F.max("places").alias("max_hits"),
    )
