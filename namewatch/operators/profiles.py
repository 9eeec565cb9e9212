"""Per-feed profiles of entity mentions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from namewatch.functions.numbers import total
from namewatch.operators.counting import count_entities
from namewatch.operators.dictionary import Dictionary
from namewatch.operators.matching import mentions, tag_captures
from namewatch.operators.posts import is_kept
from namewatch.operators.ranking import DEFAULT_TOP_K, get_top_entities
from namewatch.plans.lineage import materialize
from namewatch.plans.ordering import top_n_per_group

# Maps each entity type to its count column in a feed profile.
TYPE_COLUMNS = {
    "Person": "people",
    "Organization": "organizations",
    "University": "universities",
    "Place": "places",
    "Technology": "technologies",
    "ProgrammingLanguage": "languages",
}

# Scores are rounded to this many decimals for ranking, so floating-point error does not break ties.
_SCORE_DECIMALS = 9


def count_names_per_feed(posts: DataFrame, dictionary: Dictionary) -> DataFrame:
    """Count the distinct posts that mention each name in each feed. Returns (feed_url, name, n_posts)."""
    name_mentions = mentions(posts, dictionary, "feed_url", "post_id")
    return name_mentions.groupBy("feed_url", "name").agg(
        F.count_distinct("post_id").alias("n_posts")
    )


def get_top_entities_per_feed(
    posts: DataFrame, dictionary: Dictionary, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return each feed's `k` most frequent entities, with their `share` of the feed's detections."""
    counts = materialize(count_entities(posts, dictionary, by=["feed_url"]))
    totals = counts.groupBy("feed_url").agg(F.sum("n").alias("detections"))
    top_entities = get_top_entities(counts, k, within=["feed_url"]).join(
        totals, "feed_url"
    )
    return top_entities.withColumn("share", F.col("n") / F.col("detections")).drop(
        "detections"
    )


def compute_type_profiles(posts: DataFrame, dictionary: Dictionary) -> DataFrame:
    """Compute each feed's detection coverage of valid posts and its detection counts by entity type."""
    entries_per_type = dictionary.table.groupBy("name").agg(
        *(
            F.count_if(F.col("entity_type") == entity_type).alias(column)
            for entity_type, column in TYPE_COLUMNS.items()
        )
    )
    captures = tag_captures(
        posts.withColumn("kept", is_kept()), dictionary, "feed_url", "kept"
    )
    exploded_names = captures.select(
        "feed_url", "kept", "copies", F.posexplode_outer("names").alias("pos", "name")
    )
    copies = F.col("copies")
    is_first_name = F.col("pos") == 0
    valid_count = total(
        F.when(F.col("kept") & (is_first_name | F.col("pos").isNull()), copies)
    )
    tagged_count = total(F.when(is_first_name, copies))
    return (
        dictionary.derive(entries_per_type)
        .join(exploded_names, "left")
        .groupBy("feed_url")
        .agg(
            valid_count.alias("posts_kept"),
            tagged_count.alias("posts_tagged"),
            F.try_divide(tagged_count, valid_count).alias("coverage"),
            *(
                total(F.col(column) * copies).alias(column)
                for column in TYPE_COLUMNS.values()
            ),
        )
    )


def get_top_names_by_tfidf(
    posts: DataFrame, dictionary: Dictionary, k: int = 5
) -> DataFrame:
    """Return each feed's top `k` names by TF-IDF. Names found in every feed have zero IDF and are excluded."""
    counts = materialize(count_names_per_feed(posts, dictionary))
    total_feeds = counts.agg(F.count_distinct("feed_url")).scalar()
    doc_frequencies = (
        counts.groupBy("name")
        .agg(F.count("*").alias("n_feeds"))
        .filter(F.col("n_feeds") < total_feeds)
    )
    scored = (
        dictionary.derive(doc_frequencies)
        .join(counts, stored=True)
        .withColumn("score", F.col("n_posts") * F.ln(total_feeds / F.col("n_feeds")))
    )
    top_names = top_n_per_group(
        scored, ["feed_url"], [F.round("score", _SCORE_DECIMALS).desc(), "name"], k
    )
    return top_names.select("feed_url", "rank", "name", "n_posts", "n_feeds", "score")
