"""Root resolution for parent-pointer chains: dictionary aliases and crossposts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from namewatch.functions.numbers import null_to_zero
from namewatch.operators.dictionary import Dictionary, parse_typed_entries
from namewatch.operators.matching import current_posts, find_distinct_post_names
from namewatch.plans.concurrency import run_in_parallel
from namewatch.plans.joins import Lookup, TableSize, measure_table_size, salted_join
from namewatch.plans.lineage import materialize

OK, DANGLING, LOOP = "ok", "dangling", "loop"

_JUMPS_PER_PASS = 3


def resolve_roots(edges: DataFrame) -> DataFrame:
    """Resolve materialized (id, parent) rows with unique ids to (id, root, hops, status).

    A chain ends at a node whose parent is null (`OK`) or unknown (`DANGLING`). If it enters a cycle
    (`LOOP`), root is the smallest id in the cycle and hops is null.

    Each iteration applies several pointer-jumping steps to the unresolved nodes, so the number of iterations
    is logarithmic in the length of the longest chain. Whole trees converge on a few targets, which skews the
    join key, so the targets are joined with a broadcast or salted join.
    """
    is_root = F.col("parent").isNull()
    is_unresolved = F.col("status").isNull()
    roots = edges.filter(is_root).select(
        "id",
        F.col("id").alias("root"),
        F.lit(0).alias("hops"),
        F.lit(OK).alias("status"),
    )
    paths = materialize(_init_paths(edges.filter(~is_root), edges))
    resolved = paths.filter(~is_unresolved)
    counts = None
    size = measure_table_size(paths)
    while True:
        unresolved = paths.filter(is_unresolved)
        prev_counts = counts
        stats = unresolved.agg(
            F.count("*"), F.count_distinct("root"), F.count_if("lowered")
        )
        *counts, min_id_updates = stats.first()
        # If no path was resolved, none of the rest will be. If the distinct target count is unchanged, all
        # targets are on cycles. If no path's minimum id decreased, each has traversed its entire cycle.
        if counts[0] == 0 or (counts == prev_counts and not min_id_updates):
            break
        targets = _build_target_lookup(resolved.unionByName(unresolved), size)
        paths = unresolved.withColumn("lowered", F.lit(False))
        for jump in range(_JUMPS_PER_PASS):
            paths = _extend_paths(targets.join(paths, "left", stored=jump == 0))
        paths = materialize(paths)
        resolved = resolved.unionByName(paths.filter(~is_unresolved))

    cyclic_paths = (
        _build_target_lookup(unresolved, size)
        .join(unresolved, stored=True)
        .select(
            "id",
            F.col("target.lowest").alias("root"),
            F.lit(None).alias("hops"),
            F.lit(LOOP).alias("status"),
        )
    )
    chains = roots.unionByName(resolved.select(*roots.columns)).unionByName(
        cyclic_paths
    )
    return chains.withColumn("hops", F.col("hops").cast("int"))


def _init_paths(children: DataFrame, edges: DataFrame) -> DataFrame:
    """Build one-hop paths, where `root` is the current endpoint and `lowest` is the smallest id visited before it."""
    parents = edges.select(
        F.col("id").alias("parent"), F.col("parent").isNull().alias("parent_is_root")
    )
    parent_exists = F.col("parent_is_root").isNotNull()
    return salted_join(children, parents, "parent", "left").select(
        "id",
        F.when(parent_exists, F.col("parent")).otherwise(F.col("id")).alias("root"),
        parent_exists.cast("long").alias("hops"),
        F.when(~parent_exists, DANGLING)
        .when(F.col("parent_is_root"), OK)
        .alias("status"),
        F.col("id").alias("lowest"),
        F.lit(True).alias("lowered"),
    )


def _build_target_lookup(paths: DataFrame, size: TableSize) -> Lookup:
    target = F.struct("root", "hops", "status", "lowest").alias("target")
    return Lookup(paths.select(F.col("id").alias("root"), target), "root", size)


def _extend_paths(paths: DataFrame) -> DataFrame:
    """Extend each path with the path of its `target`, which is null or has zero hops at the end of a chain."""
    return paths.select(
        "id",
        F.coalesce("target.root", "root").alias("root"),
        (F.col("hops") + null_to_zero("target.hops")).alias("hops"),
        F.coalesce("status", "target.status").alias("status"),
        F.least("lowest", "target.lowest").alias("lowest"),
        (
            F.col("lowered") | (F.least("lowest", "target.lowest") < F.col("lowest"))
        ).alias("lowered"),
    )


def resolve_aliases(gazetteer: DataFrame) -> DataFrame:
    """Return (entry_id, canonical_id, hops, status) for every entry by applying `resolve_roots` to alias_of."""
    chains = resolve_roots(
        gazetteer.select("entry_id", "alias_of").toDF("id", "parent")
    )
    return chains.toDF("entry_id", "canonical_id", "hops", "status")


def count_canonical_entities(posts: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """For each canonical entry, count the distinct posts that mention any of its names, and the names used.

    Each entity reuses the precomputed count of its most frequent name. Only its other names are joined to
    individual posts, which avoids join fan-out when thousands of entities share a very common name.
    """
    dictionary = Dictionary(
        parse_typed_entries(gazetteer).select("entry_id", "entity_name")
    )
    mentions, aliases = run_in_parallel(
        posts.sparkSession,
        lambda: materialize(find_distinct_post_names(posts, dictionary)),
        lambda: resolve_aliases(gazetteer),
    )
    support = dictionary.derive(
        mentions.groupBy("name").agg(F.count("*").alias("n_posts"))
    )
    name_mapping = dictionary.table.join(aliases, "entry_id").select(
        "canonical_id", "name"
    )
    names = materialize(support.join(name_mapping.distinct()))

    top_name = F.max(F.struct("n_posts", "name"))
    entities = names.groupBy("canonical_id").agg(
        top_name["name"].alias("lead"),
        top_name["n_posts"].alias("lead_posts"),
        F.count("*").alias("n_names"),
    )
    other_names = salted_join(names, entities, "canonical_id").filter(
        F.col("name") != F.col("lead")
    )
    extra_post_counts = (
        dictionary.derive(other_names.select("name", "canonical_id", "lead"))
        .join(mentions, stored=True)
        .join(
            mentions.withColumnRenamed("name", "lead"), ["lead", "post_id"], "left_anti"
        )
        .groupBy("canonical_id")
        .agg(F.count_distinct("post_id").alias("further"))
    )
    return entities.join(extra_post_counts, "canonical_id", "left").select(
        "canonical_id",
        (F.col("lead_posts") + null_to_zero("further")).alias("n_posts"),
        "n_names",
    )


def count_stories(posts: DataFrame, dictionary: Dictionary) -> DataFrame:
    """Return each name's current post count, distinct original post count and maximum crosspost depth.

    A post whose crosspost chain enters a cycle counts as a separate story.
    """
    latest_posts = materialize(
        current_posts(posts, dictionary, "crosspost_of").withColumnRenamed(
            "post_id", "id"
        )
    )
    chains = resolve_roots(
        latest_posts.select("id", F.col("crosspost_of").alias("parent"))
    )
    posts_with_roots = latest_posts.select("id", "names").join(
        chains.filter(F.col("hops") > 0), "id", "left"
    )
    return (
        posts_with_roots.withColumn("name", F.explode("names"))
        .groupBy("name")
        .agg(
            F.count("*").alias("n_posts"),
            F.count_distinct(F.coalesce("root", "id")).alias("n_stories"),
            null_to_zero(F.max("hops")).alias("max_depth"),
        )
    )
