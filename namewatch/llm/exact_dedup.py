"""Exact deduplication with built-in functions only.

Texts are grouped by a 128-bit hash, which is all that is shuffled for a text without copies. The texts that
share a hash are then compared byte by byte, so that a collision, even a crafted one, never merges two of them.
"""

from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from namewatch.llm.documents import (
    wrap_rows,
    row_tiebreak,
    materialize_lookup,
    text_or_empty,
)
from namewatch.plans.joins import Lookup
from namewatch.plans.ordering import top_n_per_group

Keep = Literal["smallest", "largest"]

_BEST_ID = {"smallest": F.min, "largest": F.max}
_BEST_FIRST = {"smallest": F.asc_nulls_last, "largest": F.desc_nulls_last}


def content_hash(text: Column) -> Column:
    return F.unhex(F.md5(text))


def find_exact_duplicates(docs: DataFrame, keep: Keep = "smallest") -> DataFrame:
    """(doc_id, text, keep_id, group_size, kept) for every row, where a group is all rows with the same text.

    `keep_id` is the smallest or largest id of the group, and `kept` says that the row has this id. A null text
    equals the empty one. A null id is kept only if its group has no other. Repeated rows all count and all get
    the same answer. Texts of any length are compared whole, other columns are ignored, and no rows give no rows.
    """
    texts = docs.select(
        "doc_id",
        text_or_empty().alias("text"),
        content_hash(text_or_empty()).alias("hash"),
    )
    groups = (
        _find_duplicate_hashes(texts)
        .screen(texts)
        .groupBy("hash", "text")
        .agg(
            _BEST_ID[keep]("doc_id").alias("keep_id"), F.count("*").alias("group_size")
        )
    )
    # A hash with a single text stands for it. Only the texts of a collision are needed any further.
    collides = F.count("*").over(Window.partitionBy("hash")) > 1
    witnessed = groups.withColumn("witness", F.when(collides, F.col("text"))).drop(
        "text"
    )
    matched = (
        materialize_lookup(
            witnessed.filter((F.col("group_size") > 1) | F.col("witness").isNotNull()),
            "hash",
        )
        .annotate(texts)
        .filter(F.col("witness").isNull() | (F.col("witness") == F.col("text")))
    )
    keep_id = F.coalesce("keep_id", "doc_id")
    return matched.select(
        "doc_id",
        "text",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        keep_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_exact_duplicates(docs: DataFrame, keep: Keep = "smallest") -> DataFrame:
    """Exactly one row for each text, with all its columns: the one that `find_copies` marks as kept.

    If several rows have that id and text, a hash of their other columns decides.
    """
    rows = wrap_rows(docs, hash=content_hash(text_or_empty()))
    repeated = _find_duplicate_hashes(rows)
    copies = repeated.restrict(rows).withColumn("text", text_or_empty("row.text"))
    winners = top_n_per_group(
        copies, ["hash", "text"], [_BEST_FIRST[keep]("row.doc_id"), row_tiebreak()], 1
    )
    return repeated.exclude(rows).select("row.*").union(winners.select("row.*"))


def _find_duplicate_hashes(rows: DataFrame) -> Lookup:
    return materialize_lookup(
        rows.groupBy("hash").count().filter(F.col("count") > 1).select("hash"), "hash"
    )
