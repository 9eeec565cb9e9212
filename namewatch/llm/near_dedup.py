"""Group near-duplicate documents using an inverted-index join on MinHash coordinates.

1. Documents with identical shingle sets are collapsed into one node.
2. Each node is indexed by its (coordinate, value) keys, and the posting lists are joined as described in
   `posting_join`. Most nodes share too few keys and are pruned immediately. Only the candidates' texts are re-read.
3. Signatures cannot distinguish a match from a near miss, so a large cluster of similar but non-matching texts would
   need an all-pairs comparison. Unresolved nodes are therefore re-indexed by their shingles, for which prefix
   filtering is exact. This prunes the near misses as well.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from namewatch.llm.batches import limit_arrow_batch_size, apply_batch_udf
from namewatch.llm.documents import (
    wrap_rows,
    row_key,
    row_tiebreak,
    materialize_lookup,
    text_or_empty,
)
from namewatch.llm.posting_join import PostingJoin, build_prefix_index
from namewatch.llm.shingles import MinHash
from namewatch.plans.lineage import materialize
from namewatch.plans.ordering import top_n_per_group


def find_near_duplicates(docs: DataFrame, minhash: MinHash | None = None) -> DataFrame:
    """Assign each row to a near-duplicate group, returning (doc_id, n_shingles, component_id, kept).

    Text is split into words on ASCII whitespace, with A-Z lowercased. `component_id` is the smallest id in the row's
    connected component, and `kept` is true when it equals the row's id. Null or blank text has no shingles and no
    matches. A row with a null id is matched normally, but is kept only if its group has no non-null id. Duplicate
    rows get the same result, and rows with the same id but different text are separate documents. Text is never
    truncated, other columns are ignored, and empty input produces empty output.
    """
    grouped = _assign_duplicate_groups(docs, minhash or MinHash())
    component_id = F.coalesce("first_id", "doc_id")
    return grouped.select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash | None = None) -> DataFrame:
    """Keep exactly one row with the smallest id from each `find_near_duplicates` group, preserving all columns."""
    group_members = _assign_duplicate_groups(docs, minhash or MinHash()).filter(
        F.col("first_key").isNotNull()
    )
    is_canonical = (F.col("key") == F.col("first_key")).alias("stays")
    member_lookup = materialize_lookup(
        group_members.select("key", is_canonical).distinct(), "key"
    )
    rows = wrap_rows(docs, key=row_key())
    canonical_rows = top_n_per_group(
        member_lookup.derive(member_lookup.table.filter("stays")).restrict(rows),
        ["key"],
        [row_tiebreak()],
        1,
    )
    return (
        member_lookup.exclude(rows)
        .select("row.*")
        .union(canonical_rows.select("row.*"))
    )


def _assign_duplicate_groups(docs: DataFrame, minhash: MinHash) -> DataFrame:
    """Return (doc_id, key, n_shingles, first_id, first_key) per row. The last two are null for singleton groups."""
    texts = limit_arrow_batch_size(docs).select(
        "doc_id", row_key().alias("key"), text_or_empty().alias("text")
    )
    sketch = apply_batch_udf(
        partial(_compute_sketches, minhash),
        F.col("text"),
        "n_shingles bigint, digest binary, signature array<bigint>",
    )
    sketches = texts.select("doc_id", "key", sketch.alias("sketch")).select(
        "doc_id", "key", "sketch.*"
    )
    rows = materialize(sketches.withColumn("row", F.monotonically_increasing_id()))

    non_empty_rows = rows.filter(F.col("n_shingles") > 0)
    digest_stats = non_empty_rows.groupBy("digest").agg(
        F.min("row").alias("first_row"), F.count("*").alias("copies")
    )
    duplicate_lookup = materialize_lookup(
        digest_stats.filter(F.col("copies") > 1).drop("copies"), "digest"
    )
    node_id = F.coalesce("first_row", "row")
    nodes = (
        duplicate_lookup.annotate(non_empty_rows)
        .filter(node_id == F.col("row"))
        .withColumnRenamed("row", "node")
    )
    component_lookup = materialize_lookup(
        _find_components(nodes, texts, minhash), "node"
    )

    doc_nodes = duplicate_lookup.annotate(rows.drop("signature")).select(
        "doc_id", "key", "n_shingles", node_id.alias("node")
    )
    doc_components = component_lookup.annotate(doc_nodes).withColumn(
        "root", F.coalesce("component", "node")
    )
    groups = doc_components.groupBy("root").agg(
        F.min("doc_id").alias("first_id"),
        F.min("key").alias("first_key"),
        F.count("*").alias("size"),
    )
    return materialize_lookup(groups.filter(F.col("size") > 1), "root").annotate(
        doc_components
    )


def _compute_sketches(minhash: MinHash, texts: pa.Array) -> pa.Array:
    shingle_sets = minhash.shingles(texts)
    columns = {
        "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
        "digest": pa.array(map(xxh3_128_digest, shingle_sets), pa.binary()),
        "signature": pa.array(
            [
                minhash.signature(shingles) if len(shingles) else None
                for shingles in shingle_sets
            ],
            pa.list_(pa.int64()),
        ),
    }
    return pa.record_batch(columns).to_struct_array()


def _find_components(nodes: DataFrame, texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Return (node, component) for each node connected to a smaller node id, directly or transitively."""
    postings = nodes.select(
        "node",
        F.lit(minhash.coordinates).alias("size"),
        F.explode("signature").alias("list"),
    )
    signature_index = build_prefix_index(
        postings, lambda overlap, _: overlap >= minhash.matches
    )
    candidates = nodes.select("key", "node", "n_shingles").join(
        signature_index.select("node").distinct(), "node"
    )
    candidate_lookup = materialize_lookup(candidates, "key")
    candidate_texts = (
        candidate_lookup.join(candidate_lookup.screen(texts.drop("doc_id")))
        .drop("key")
        .dropDuplicates(["node"])
    )
    posting_join = PostingJoin(
        materialize(candidate_texts), candidate_lookup.size, minhash
    )
    posting_join.compare_within_blocks(signature_index)

    def compute_shingle_sets(batch: pa.Array) -> pa.Array:
        return pa.array(
            [shingles.view(np.int64) for shingles in minhash.shingles(batch)],
            pa.list_(pa.int64()),
        )

    shingle_sets = apply_batch_udf(
        compute_shingle_sets, F.col("text"), "array<bigint>"
    ).alias("set")
    unresolved_nodes = materialize(
        posting_join.undecided(signature_index).select(
            "node", F.col("n_shingles").alias("size"), shingle_sets
        )
    )
    if not unresolved_nodes.isEmpty():
        shingle_index = build_prefix_index(
            unresolved_nodes.select("node", "size", F.explode("set").alias("list")),
            minhash.links,
        )
        posting_join.compare_across_blocks(
            shingle_index, posting_join.compare_within_blocks(shingle_index)
        )
    return posting_join.components
