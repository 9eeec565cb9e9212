"""Gazetteer version history and point-in-time entity counts as of each capture.

Timestamps are stored as epoch microseconds so that unbounded intervals can use min and max sentinel values.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from namewatch.functions.text import lowercase
from namewatch.operators.dictionary import ENTITY_COLUMNS, parse_typed_entries
from namewatch.operators.matching import tokenize_posts
from namewatch.plans.joins import Lookup
from namewatch.plans.lineage import materialize
from namewatch.plans.ordering import (
    max_before,
    min_before,
    sum_before,
    with_running_aggregates,
)

PUT, DELETE = "put", "delete"
BEGINNING, END = -(2**63), 2**63 - 1


def is_valid_edit() -> Column:
    """Return whether edit_kind is exactly 'put' or 'delete'. Never null."""
    return F.coalesce(F.col("edit_kind").isin(PUT, DELETE), F.lit(False))


def build_entry_versions(gazetteer: DataFrame, edits: DataFrame) -> DataFrame:
    """Build each entry's SCD Type 2 history: entry_id, entity columns, lowercased `name` and validity interval.

    The interval is half-open: [valid_from, valid_to). Only the edits need sorting.
    """
    entry_cols = ["entry_id", "type_label", "raw_name"]
    changes = edits.filter(is_valid_edit()).select(
        *entry_cols,
        "edit_kind",
        "edit_id",
        F.unix_micros("edited_at").alias("valid_from")
    )
    newest_first = [F.desc("valid_from"), F.desc("edit_id")]
    next_change = min_before(F.col("valid_from"))
    edit_versions = with_running_aggregates(
        changes.distinct(), ["entry_id"], newest_first, valid_to=next_change
    )
    first_changes = changes.groupBy("entry_id").agg(
        F.min("valid_from").alias("valid_to")
    )
    initial_versions = gazetteer.select(
        *entry_cols, F.lit(BEGINNING).alias("valid_from")
    )
    versions = (
        initial_versions.join(first_changes, "entry_id", "left")
        .unionByName(
            edit_versions.filter(F.col("edit_kind") == PUT).drop("edit_kind", "edit_id")
        )
        .withColumn("valid_to", F.coalesce("valid_to", F.lit(END)))
        .filter(F.col("valid_from") < F.col("valid_to"))
    )
    name = lowercase("entity_name").alias("name")
    return parse_typed_entries(versions).select(
        "entry_id", *ENTITY_COLUMNS, name, "valid_from", "valid_to"
    )


def count_hits_per_version(
    token_rows: DataFrame, versions: DataFrame, scope_cols: Sequence[str] = ()
) -> DataFrame:
    """Count matching (name, at) rows per entry version, returning entry_id, entity columns, n and last_hit_at.

    `versions` is the materialised output of `build_entry_versions`. The numeric `scope_cols` act as extra join
    keys and are also returned. A range join would fan out on common names with many entries. Instead, interval
    boundaries are sorted together with each name's mentions, and the running count is compared at both ends.
    """
    scoped_key = {"name": F.concat_ws(" ", *scope_cols, "name")}
    token_rows = token_rows.withColumns(scoped_key)
    dictionary = Lookup(versions.withColumns(scoped_key), "name")
    bounds_by_sign = F.create_map(F.lit(-1), "valid_from", F.lit(1), "valid_to")
    boundaries = dictionary.table.select(
        "*", F.explode(bounds_by_sign).alias("sign", "at")
    ).drop("valid_to")
    timeline = boundaries.unionByName(
        _aggregate_mentions_by_time(token_rows, dictionary, boundaries),
        allowMissingColumns=True,
    )
    running_counts = with_running_aggregates(
        timeline,
        ["name"],
        ["at", F.asc_nulls_last("entry_id"), "sign"],
        hits_before=sum_before(F.col("hits")),
        last_before=max_before(F.col("last_hit")),
    )
    return (
        running_counts.filter(F.col("entry_id").isNotNull())
        .groupBy(*scope_cols, "entry_id", *ENTITY_COLUMNS, "valid_from")
        .agg(
            F.sum(F.col("sign") * F.col("hits_before")).alias("n"),
            F.timestamp_micros(F.max("last_before")).alias("last_hit_at"),
        )
        .filter(F.col("n") > 0)
    )


def _aggregate_mentions_by_time(
    token_rows: DataFrame, dictionary: Lookup, boundaries: DataFrame
) -> DataFrame:
    """Count hits per name and timestamp. Hits before a name's first change or after its last form one row each."""
    ts = F.col("at")
    change_ts = F.when(~ts.isin(BEGINNING, END), ts)
    change_ranges = boundaries.groupBy("name").agg(
        F.min(change_ts).alias("first"), F.max(change_ts).alias("last")
    )
    bucket_ts = F.when(ts >= F.col("first"), F.least(ts, "last")).otherwise(BEGINNING)
    return (
        dictionary.derive(change_ranges)
        .join(dictionary.screen(token_rows))
        .groupBy("name", bucket_ts.alias("instant"))
        .agg(F.count("*").alias("hits"), F.max(ts).alias("last_hit"))
        .withColumnRenamed("instant", "at")
    )


def count_entities_as_of_capture(
    posts: DataFrame, gazetteer: DataFrame, edits: DataFrame
) -> DataFrame:
    """Count entities by matching each post against the gazetteer as of the post's fetched_at."""
    token_rows = tokenize_posts(posts, F.unix_micros("fetched_at").alias("at"))
    hits = count_hits_per_version(
        token_rows, materialize(build_entry_versions(gazetteer, edits))
    )
    return hits.groupBy(*ENTITY_COLUMNS).agg(F.sum("n").alias("n"))
