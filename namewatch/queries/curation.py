"""Dictionary curation and data quality queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from namewatch.operators import curation
from namewatch.operators.matching import find_mentions_with_context
from namewatch.operators.posts import CAPTURE_KEY
from namewatch.queries import data
from namewatch.sources.tables import read_table


def dictionary_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the dictionary for duplicate, ambiguous, unmatchable or unused entries that distort rankings."""
    return curation.audit_dictionary(
        data.posts(spark, data_dir), data.entities(spark, data_dir)
    )


def dictionary_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-type precision and recall of dictionary matching against the labelled mentions."""
    labels = read_table(spark, data_dir, "mention_labels")
    return curation.evaluate_dictionary_accuracy(labels, data.entities(spark, data_dir))


def everyday_word_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gazetteer names that mostly match a common word, which inflates their ranking."""
    return curation.find_common_word_entries(
        data.posts(spark, data_dir), data.gazetteer(spark, data_dir)
    )


def mention_contexts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every occurrence of a name with five tokens of context on each side, for manual labelling."""
    mentions = find_mentions_with_context(
        data.posts(spark, data_dir), data.entities(spark, data_dir)
    )
    return mentions.select(
        *CAPTURE_KEY,
        "token_no",
        "name",
        "written",
        F.array_join("before", " ").alias("left_text"),
        F.array_join("after", " ").alias("right_text"),
    )


def candidate_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find recurring, mostly capitalised words that are not in the dictionary yet."""
    return curation.find_candidate_entities(
        data.posts(spark, data_dir), data.entities(spark, data_dir)
    )


def misspelled_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find words at edit distance 1 from a gazetteer name."""
    return curation.find_misspellings(
        data.posts(spark, data_dir), data.gazetteer(spark, data_dir)
    )
