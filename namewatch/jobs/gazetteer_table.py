"""Maintain the gazetteer (the large dictionary) as a table updated incrementally from its change log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from namewatch.operators.history import DELETE, is_valid_edit
from namewatch.plans.ordering import latest_per_group
from namewatch.storage.store import Store

_EDIT_ORDER = ("edited_at", "edit_id")


def create_gazetteer_table(gazetteer: DataFrame, path: str) -> None:
    """Initialize the table from an imported gazetteer with no edits applied, unless it already exists."""
    initial_edit_columns = {
        "last_edit": F.lit(None).cast("struct<edited_at: timestamp, edit_id: bigint>"),
        "removed": F.lit(False),
    }
    store = Store(gazetteer.sparkSession, path)
    if "entries" in store:
        return
    store.replace("entries", gazetteer.withColumns(initial_edit_columns))
    store.commit()


def merge_edits(edits: DataFrame, path: str) -> None:
    """Apply each entry's latest put or delete, unless a newer one is stored. Invalid edits are quarantined.

    Deleted entries are retained as tombstones. This stops an older, late-arriving put from restoring
    the entry, and preserves its alias for a newer put.
    """
    latest_edits = latest_per_group(
        edits.filter(is_valid_edit()), ["entry_id"], _EDIT_ORDER
    ).select(
        "entry_id",
        "type_label",
        "raw_name",
        F.struct(*_EDIT_ORDER).alias("last_edit"),
        (F.col("edit_kind") == DELETE).alias("removed"),
    )
    store = Store(edits.sparkSession, path)
    last_applied_edit = F.col("stored.last_edit")
    updates = (
        store.with_stored("entries", latest_edits, ["entry_id"])
        .filter(last_applied_edit.isNull() | (F.col("last_edit") > last_applied_edit))
        .select(*latest_edits.columns, "stored.alias_of")
    )
    store.upsert("entries", updates, ["entry_id"])
    store.upsert("quarantine", edits.filter(~is_valid_edit()).distinct(), ["edit_id"])
    store.commit()


def read_gazetteer_table(spark: SparkSession, path: str) -> DataFrame:
    """Return the non-deleted entries, each with the ID of its last applied edit, if any."""
    entries = Store(spark, path).read("entries").filter(~F.col("removed"))
    return entries.select(
        "entry_id",
        "type_label",
        "raw_name",
        "alias_of",
        F.col("last_edit.edit_id").alias("last_edit_id"),
    )


def read_quarantined_edits(spark: SparkSession, path: str) -> DataFrame:
    """Return the edits that were quarantined for being neither puts nor deletes."""
    return Store(spark, path).read("quarantine")
