"""Streaming post counts per gazetteer entry, with gazetteer edits applied from a second stream."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from namewatch.functions.text import tokens
from namewatch.operators.history import (
    build_entry_versions,
    is_valid_edit,
    count_hits_per_version,
)
from namewatch.operators.posts import filter_valid_posts, post_text
from namewatch.plans.joins import Lookup
from namewatch.plans.lineage import materialize
from namewatch.storage.store import Store
from namewatch.streaming.sinks import store_sink

_HITS_SCHEMA = "entry_id bigint, batch int, n bigint, last_hit_at timestamp"


def keep_entry_counts(
    posts: DataFrame, edits: DataFrame, gazetteer: DataFrame, path: str
) -> list[DataStreamWriter]:
    """Maintain post counts per gazetteer entry, matching on the entry's name as of each post's capture time.

    The store holds the version history of all entries, plus the tokens and hits of each batch. Each batch matches
    its own posts against those versions. Only edited entries are rebuilt and recounted, starting from the first
    batch with a post at or after the earliest edit. The cost of a late edit therefore depends on how late it is.
    """
    texts_df = filter_valid_posts(posts).select(
        F.unix_micros("fetched_at").alias("at"), post_text().alias("text")
    )
    valid_edits_df = edits.filter(is_valid_edit()).withColumn(
        "at", F.unix_micros("edited_at")
    )
    is_edit = F.col("edit_id").isNotNull()
    distinct_tokens = F.array_distinct(tokens("text")).alias("tokens")

    def process_batch(store: Store, batch_df: DataFrame) -> None:
        current_batch = store.version
        batch_edits_df = materialize(
            batch_df.filter(is_edit).select(*valid_edits_df.columns).distinct()
        )
        new_posts_df = batch_df.filter(~is_edit).select(
            F.lit(current_batch).alias("batch"), "at", distinct_tokens
        )
        store.append("posts", new_posts_df, order=["batch"])
        if "versions" not in store:
            store.replace(
                "versions", build_entry_versions(gazetteer, batch_edits_df.limit(0))
            )

        start_batch = current_batch
        edited_ids_df = batch_edits_df.select("entry_id")
        if (min_edited_at := batch_edits_df.agg(F.min("at")).first()[0]) is not None:
            time_filter = F.col("at") >= min_edited_at
            start_batch = (
                store.read("posts")
                .filter(time_filter)
                .agg(F.least(F.min("batch"), F.lit(current_batch)))
                .first()[0]
            )
            edited_ids_df = _apply_edits(store, gazetteer, batch_edits_df, time_filter)

        stale_keys_df = edited_ids_df.withColumn(
            "batch", F.explode(F.sequence(F.lit(start_batch), F.lit(current_batch)))
        )
        versions_df = materialize(
            store.read("versions")
            .join(stale_keys_df, "entry_id", "left")
            .fillna({"batch": current_batch})
        )
        posts_to_count_df = store.read("posts").filter(F.col("batch") >= start_batch)
        hits_df = count_hits_per_version(
            posts_to_count_df.select("batch", "at", F.explode("tokens").alias("name")),
            versions_df,
            ["batch"],
        )
        key_cols = ["entry_id", "batch"]
        store.upsert(
            "hits", _aggregate_hits(hits_df, *key_cols), key_cols, delete=stale_keys_df
        )

    return [
        store_sink(
            texts_df.unionByName(valid_edits_df, allowMissingColumns=True),
            path,
            process_batch,
        )
    ]


def read_entry_counts(spark: SparkSession, path: str) -> DataFrame:
    """Return (entry_id, n, last_hit_at) aggregated over all batches of `keep_entry_counts`."""
    return _aggregate_hits(
        Store(spark, path).read("hits", or_empty=_HITS_SCHEMA), "entry_id"
    )


def _aggregate_hits(hits_df: DataFrame, *group_cols: str) -> DataFrame:
    return hits_df.groupBy(*group_cols).agg(
        F.sum("n").alias("n"), F.max("last_hit_at").alias("last_hit_at")
    )


def _apply_edits(
    store: Store, gazetteer: DataFrame, batch_edits_df: DataFrame, time_filter: Column
) -> DataFrame:
    """Append edits not yet stored, rebuild the version history of the affected entries, and return their IDs."""
    stored_edits_df = store.read("edits", or_empty=batch_edits_df.schema).filter(
        time_filter
    )
    new_edits_df = store.append(
        "edits",
        batch_edits_df.join(stored_edits_df, "edit_id", "left_anti"),
        order=["at"],
    )
    edited_entries = Lookup(new_edits_df.select("entry_id").distinct(), "entry_id")
    rebuilt_df = build_entry_versions(
        edited_entries.restrict(gazetteer), edited_entries.restrict(store.read("edits"))
    )
    stale_df = store.read("versions", thin_out=edited_entries.restrict)
    store.upsert("versions", rebuilt_df, ["entry_id", "valid_from"], delete=stale_df)
    return edited_entries.table
