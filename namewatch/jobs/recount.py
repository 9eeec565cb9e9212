"""Incrementally update stored entity counts when the dictionary changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from namewatch.functions.numbers import checksum, null_to_zero
from namewatch.operators.counting import count_names, to_entities
from namewatch.operators.dictionary import ENTITY_COLUMNS, Dictionary
from namewatch.operators.posts import CAPTURE_KEY
from namewatch.plans.joins import Lookup
from namewatch.storage.store import Store

_COUNTS_SCHEMA = "entity_type string, entity_name string, n bigint"


def apply_dictionary(posts: DataFrame, dictionary: Dictionary, path: str) -> DataFrame:
    """Update the stored counts for `posts` to match `dictionary`, and report the effect on each entity.

    The store caches the post count of every name searched for so far, including zeros. Post text is therefore
    scanned only if the dictionary has new names; new types, spellings and duplicates are computed from the cache.
    The cache is invalidated when the checksum of the capture keys changes.
    """
    store = Store(posts.sparkSession, path)
    captures_checksum = posts.agg(checksum(*CAPTURE_KEY)).first()[0]
    if "names" in store and store.notes.get("captures") != captures_checksum:
        store.replace("names", store.read("names").limit(0))
    store.notes["captures"] = captures_checksum
    name_counts = store.read("names", or_empty="name string, n bigint")
    new_names = Lookup(
        dictionary.table.select("name")
        .distinct()
        .join(name_counts, "name", "left_anti"),
        "name",
    )
    if new_names.size.rows:
        new_counts = new_names.table.join(count_names(posts, new_names), "name", "left")
        name_counts = name_counts.unionByName(
            store.append("names", new_counts.withColumn("n", null_to_zero("n")))
        )

    before = store.read("counts", or_empty=_COUNTS_SCHEMA).withColumnRenamed(
        "n", "n_before"
    )
    after = to_entities(
        name_counts.filter(F.col("n") > 0), dictionary
    ).withColumnRenamed("n", "n_after")
    n_before = F.col("n_before")
    n_after = F.col("n_after")
    effect = (
        F.when(n_before == 0, "added")
        .when(n_after == 0, "removed")
        .when(n_before == n_after, "same")
        .otherwise("changed")
    )
    report = store.replace(
        "effects",
        before.join(after, list(ENTITY_COLUMNS), "full")
        .fillna(0)
        .withColumn("effect", effect),
    )

    updates = report.filter(F.col("effect").isin("added", "changed")).select(
        *ENTITY_COLUMNS, n_after.alias("n")
    )
    store.upsert(
        "counts",
        updates,
        ENTITY_COLUMNS,
        delete=report.filter(F.col("effect") == "removed"),
    )
    store.commit()
    return report


def read_counts(spark: SparkSession, path: str) -> DataFrame:
    """Read the stored (entity_type, entity_name, n) counts for the most recently applied dictionary."""
    return Store(spark, path).read("counts")
