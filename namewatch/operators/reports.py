"""Report sections for a run, built as rows numbered in display order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from namewatch.entity_types import ENTITY_TYPES, TOTAL
from namewatch.functions import wording
from namewatch.functions.numbers import total
from namewatch.operators.dictionary import Dictionary
from namewatch.operators.ranking import DEFAULT_TOP_K, rank_entities, get_top_entities


def build_ranking_report(counts: DataFrame, dictionary: Dictionary) -> DataFrame:
    """Return every counted entity with its rank and a `line` formatted for the full ranking."""
    return rank_entities(counts, dictionary).withColumn(
        "line", wording.format_count_line(wording.RANKING_LINE)
    )


def build_top_k_report(counts: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return the `k` most frequent entities with their rank and a `line` formatted for the top-k report."""
    return get_top_entities(counts, k).withColumn(
        "line", wording.format_count_line(wording.TOP_LINE)
    )


def build_type_report(counts: DataFrame) -> DataFrame:
    """Return exactly seven rows of (line_no, entity_type, n): the total, then each type (0 if not detected)."""
    entity_type = F.col("entity_type")
    conditions = {
        TOTAL: F.lit(True),
        **{name: entity_type == name for name in ENTITY_TYPES},
    }
    lines = [
        F.struct(
            F.lit(line_no).alias("line_no"),
            F.lit(label).alias("entity_type"),
            total(F.when(condition, F.col("n"))).alias("n"),
        )
        for line_no, (label, condition) in enumerate(conditions.items(), start=1)
    ]
    return counts.agg(F.array(*lines).alias("lines")).select(F.inline("lines"))
