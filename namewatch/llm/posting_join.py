"""Set similarity join over posting lists that never materializes candidate pairs as rows.

Each node is a set and appears in one posting list (`list`) per key. Prefix filtering relies on the fact that two
nodes with enough keys in common must share a key in their *prefixes*, their rarest keys. Such nodes are grouped
into blocks of bounded size. Within a block, signature collisions are counted, and pairs that reach the match
threshold are verified on their full sets. The cross-block pass skips lists whose nodes are already in a single
component, and the largest component of every other list.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from namewatch.graph.components import connected_components
from namewatch.llm.batches import map_groups, lengths_to_offsets
from namewatch.llm.documents import materialize_lookup
from namewatch.llm.shingles import MinHash
from namewatch.plans.joins import Lookup, TableSize, salted_join
from namewatch.plans.lineage import materialize

# Target shingles per block. Each text counts as at least LEAST_WEIGHT, which also bounds the nodes per block.
BLOCK_SHINGLES = 500_000
LEAST_WEIGHT = 4000


def build_prefix_index(
    postings: DataFrame, meets_threshold: Callable[[Column, Column], Column]
) -> DataFrame:
    """Build a materialized (node, size, typicality, list) index of shared prefix keys from (node, size, list) rows.

    A key is in the prefix if sharing it and all more frequent keys would be enough for a link. `meets_threshold`
    decides this from the number of those keys, and the node's size plus the smallest size in the posting list.
    `typicality` is higher for nodes with frequent keys.
    """
    list_stats = postings.groupBy("list").agg(
        F.count("*").alias("count"), F.min("size").alias("smallest")
    )
    shared_lists = materialize(list_stats.filter(F.col("count") > 1))
    keys_by_frequency = F.sort_array(
        F.collect_list(F.struct("count", "list", "smallest")), asc=False
    )
    prefix = F.filter(
        "keys",
        lambda key, index: meets_threshold(
            index.cast("long") + 1, F.col("size") + key.smallest
        ),
    )
    return materialize(
        salted_join(postings, shared_lists, "list", counts=shared_lists)
        .groupBy("node", "size")
        .agg(
            keys_by_frequency.alias("keys"),
            (F.sum("count") / F.col("size")).alias("typicality"),
        )
        .select("node", "size", "typicality", F.explode(prefix["list"]).alias("list"))
    )


class PostingJoin:
    """Incrementally cluster materialized `members` (node, n_shingles, text) into connected components.

    `components` holds the (node, component) assignments found so far, omitting each component's smallest node.
    `size` is the size of a narrow table with one row per member.
    """

    def __init__(self, members: DataFrame, size: TableSize, minhash: MinHash):
        self._members = members.withColumn(
            "weight", F.greatest("n_shingles", F.lit(LEAST_WEIGHT))
        )
        self._weights = Lookup(self._members.select("node", "weight"), "node", size)
        self._minhash = minhash
        self.components = members.select(
            "node", F.col("node").alias("component")
        ).limit(0)

    def compare_within_blocks(self, postings: DataFrame) -> DataFrame:
        """Block nodes by leader, link similar nodes within each block, and return (node, block).

        A node's leader is the node with the highest typicality in its posting lists. If a leader's group spans
        several blocks, the leader is replicated to each, so a cluster of near duplicates is linked in linear time.
        """
        list_leader = F.max(F.struct("typicality", "size", "node")).alias("head")
        list_leaders = materialize(
            postings.groupBy("list").agg(list_leader, F.count("*").alias("count"))
        )
        leader_candidates = salted_join(
            postings.select("list", "node"), list_leaders, "list", counts=list_leaders
        )
        node_leaders = leader_candidates.groupBy("node").agg(
            F.max("head")["node"].alias("leader")
        )
        blocks = self._dealt(node_leaders, "leader").withColumn(
            "block", F.xxhash64("leader", "share")
        )
        replicated_leaders = (
            blocks.filter(F.col("shares") > 1)
            .select("block", "leader", F.lit(True))
            .distinct()
        )
        self._meet(
            blocks.select("block", "node", F.lit(False)).union(replicated_leaders),
            visitors_only=False,
        )
        return blocks.select("node", "block")

    def undecided(self, postings: DataFrame) -> DataFrame:
        """Return the members that share a posting list with a node from another component."""
        mixed_lists = materialize_lookup(
            self._mixed_lists(self._labelled(postings)), "list"
        )
        return self._attach(
            self._members,
            mixed_lists.join(postings, stored=True).select("node").distinct(),
        )

    def compare_across_blocks(self, postings: DataFrame, blocks: DataFrame) -> None:
        """Probe each node outside a posting list's largest component against the other blocks in that list."""
        block_postings = self._attach(self._labelled(postings), blocks)
        probe_nodes = F.filter("nodes", lambda node: node.component != F.col("skipped"))
        list_blocks = materialize(
            block_postings.groupBy("list", "block")
            .agg(F.collect_list(F.struct("node", "component")).alias("nodes"))
            .join(self._mixed_lists(block_postings), "list")
            .select("list", "block", probe_nodes["node"].alias("visitors"))
        )
        source_blocks = Lookup(
            list_blocks.filter(F.array_size("visitors") > 0).withColumnRenamed(
                "block", "home"
            ),
            "list",
        )
        probes = (
            source_blocks.join(list_blocks.drop("visitors"), stored=True)
            .filter(F.col("block") != F.col("home"))
            .groupBy("block", "home")
            .agg(
                F.array_distinct(F.flatten(F.collect_list("visitors"))).alias(
                    "visitors"
                )
            )
            .select("block", F.explode("visitors").alias("node"))
        )
        bucketed_probes = self._dealt(probes, "block")
        if not bucketed_probes.isEmpty():
            target_nodes = Lookup(
                bucketed_probes.select("block", "share").distinct(), "block"
            ).join(blocks, stored=True)
            assignment_cols = (F.xxhash64("block", "share"), "node")
            assignments = target_nodes.select(*assignment_cols, F.lit(False)).union(
                bucketed_probes.select(*assignment_cols, F.lit(True))
            )
            self._meet(assignments, visitors_only=True)

    def _attach(
        self, df: DataFrame, node_attributes: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join a narrow table with at most one row per member. The join key is not skewed, so it needs no salting."""
        return df.join(
            (
                F.broadcast(node_attributes)
                if self._weights.size.fits_broadcast
                else node_attributes
            ),
            "node",
            how,
        )

    def _labelled(self, df: DataFrame) -> DataFrame:
        return self._attach(df, self.components, "left").withColumn(
            "component", F.coalesce("component", "node")
        )

    @staticmethod
    def _mixed_lists(postings: DataFrame) -> DataFrame:
        """Return (list, skipped) for posting lists that span multiple components, where `skipped` is the largest."""
        return (
            postings.groupBy("list", "component")
            .count()
            .groupBy("list")
            .agg(
                F.max(F.struct("count", "component"))["component"].alias("skipped"),
                F.count("*").alias("components"),
            )
            .filter(F.col("components") > 1)
            .drop("components")
        )

    def _dealt(self, df: DataFrame, group_col: str) -> DataFrame:
        """Materialize `df` and hash each group's nodes into buckets (`share`) weighing about `BLOCK_SHINGLES`."""
        df = materialize(self._attach(df, self._weights.table))
        bucket_counts = df.groupBy(group_col).agg(
            F.ceil(F.sum("weight") / BLOCK_SHINGLES).alias("shares")
        )
        with_bucket_counts = materialize_lookup(
            bucket_counts.filter(F.col("shares") > 1), group_col
        ).annotate(df)
        return with_bucket_counts.withColumn(
            "share", F.pmod(F.xxhash64("node"), F.coalesce("shares", F.lit(1)))
        )

    def _meet(self, assignments: DataFrame, visitors_only: bool) -> None:
        """Compare texts within each comparison group and merge the resulting links into `components`.

        `assignments` is read by position as (meeting, node, visiting): group id, node, and whether it is a probe.
        """
        assignment_lookup = materialize_lookup(
            assignments.toDF("meeting", "node", "visiting"), "node"
        )
        assigned_texts = assignment_lookup.join(
            self._labelled(self._members.select("node", "text")), stored=True
        )
        link_nodes = partial(_link_similar_nodes, self._minhash, visitors_only)
        links = map_groups(
            assigned_texts,
            "meeting",
            ["visiting", "node"],
            link_nodes,
            "low bigint, high bigint",
        )
        edges = links.union(self.components.select("component", "node")).distinct()
        self.components = connected_components(edges, self._weights).toDF(
            "node", "component"
        )


def _link_similar_nodes(
    minhash: MinHash, visitors_only: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare each node with earlier non-probe nodes in other components, and yield edges for merged components."""
    batch = pa.concat_batches(list(batches))
    shingle_sets = minhash.shingles(batch["text"])
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    # Truncating to 16 bits can only add collisions, so it introduces no false negatives.
    signatures = np.stack(
        [minhash.signature(shingles) >> 16 for shingles in shingle_sets]
    ).astype(np.uint16)
    unique_shingles, codes = np.unique(
        np.concatenate(shingle_sets), return_inverse=True
    )
    codes, in_current_set = np.split(codes, sizes.cumsum()[:-1]), np.zeros(
        len(unique_shingles), bool
    )
    initial_components = batch["component"].to_numpy()
    components = initial_components.copy()
    num_targets = batch["visiting"].false_count

    for node in range(num_targets if visitors_only else 1, len(batch)):
        unlinked = np.flatnonzero(
            components[: min(node, num_targets)] != components[node]
        )
        collisions = np.count_nonzero(signatures[unlinked] == signatures[node], axis=1)
        candidates = unlinked[
            np.argsort(-collisions)[: np.count_nonzero(collisions >= minhash.matches)]
        ]
        in_current_set[codes[node]] = True
        # Verify the best candidate first, since linking to it usually makes the remaining checks unnecessary.
        for to_verify in (candidates[:1], candidates[1:]):
            if len(to_verify := to_verify[components[to_verify] != components[node]]):
                is_shared = in_current_set[
                    np.concatenate([codes[candidate] for candidate in to_verify])
                ]
                overlaps = np.add.reduceat(
                    is_shared, lengths_to_offsets(sizes[to_verify])[:-1], dtype=np.int64
                )
                to_merge = components[
                    np.append(
                        to_verify[
                            minhash.links(overlaps, sizes[to_verify] + sizes[node])
                        ],
                        node,
                    )
                ]
                components[np.isin(components, to_merge)] = to_merge.min()
        in_current_set[codes[node]] = False

    changed = components != initial_components
    if changed.any():
        yield pa.record_batch(
            {"low": components[changed], "high": initial_components[changed]}
        )
