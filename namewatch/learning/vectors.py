"""Sparse unit vectors and nearest-neighbour search by cosine similarity.

Each vector is a row of `id`, `dimensions` and `weights`. Vectors are compared in tiles of bounded size, and
each task emits only the top few neighbours per vector and tile.
"""

from collections.abc import Callable
from itertools import count
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from namewatch.functions.numbers import total
from namewatch.plans.concurrency import repartition_for_parallelism
from namewatch.plans.joins import Lookup
from namewatch.plans.lineage import materialize
from namewatch.plans.ordering import top_n_per_group, with_row_number

# Number of vectors on each side of a tile.
TILE_ROWS = 512

# Tiles are converted to dense matrices in chunks of this many dimensions to bound memory use.
_SLAB_DIMENSIONS = 4096
# Number of dimensions in the MinHash signature used as the sort key in the approximate search.
_SIGNATURE_LENGTH = 4
# The search tracks _SEARCH_WIDTH * k neighbours and stops once an iteration's relative gain is at most _MIN_GAIN.
_SEARCH_WIDTH = 3
_MIN_GAIN = 0.002
_PARTNERS = "id string, neighbour string, cosine double"


def build_unit_vectors(
    entries: DataFrame, id_col: str, dimension: Column, weight: Column
) -> DataFrame:
    """Build one L2-normalised sparse vector per `id_col` from entries with distinct dimensions and positive weights.

    Weights are first divided by their maximum so that proportional vectors give bitwise identical results.
    """
    entry = F.struct(dimension.alias("dimension"), weight.alias("weight"))
    grouped = entries.groupBy(F.col(id_col).alias("id")).agg(
        F.sort_array(F.collect_list(entry)).alias("cells"),
        F.max(weight).alias("largest"),
    )
    scaled = F.transform("cells", lambda x: x["weight"] / F.col("largest"))
    weights = F.aggregate(
        scaled,
        F.lit(0.0),
        lambda sum_squares, value: sum_squares + value * value,
        lambda sum_squares: F.transform(
            scaled, lambda value: value / F.sqrt(sum_squares)
        ),
    )
    return grouped.select(
        "id", F.col("cells.dimension").alias("dimensions"), weights.alias("weights")
    )


def find_nearest_neighbours(vectors: DataFrame, k: int) -> DataFrame:
    """Return the exact `k` nearest neighbours of each materialized vector as (id, rank, neighbour, cosine).

    Uses block matrix multiplication with quadratic cost, so it suits bounded datasets such as the names in a
    dictionary. Use `find_approximate_neighbours` for datasets that grow with the input.
    """
    num_blocks = max(ceil(vectors.count() / TILE_ROWS), 1)
    block_id = F.pmod(F.xxhash64("id"), num_blocks).cast("int")
    all_block_ids = F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
    queries = vectors.select(
        "*",
        block_id.alias("row"),
        all_block_ids.alias("column"),
        F.lit(True).alias("asks"),
    )
    candidates = vectors.select(
        "*",
        all_block_ids.alias("row"),
        block_id.alias("column"),
        F.lit(False).alias("asks"),
    )
    search_tile = _make_tile_search(k)
    tiles = _group_by_tile(queries.unionByName(candidates), "row", "column")
    return _top_k_neighbours(
        tiles.applyInPandas(
            lambda tile: search_tile(tile[tile.asks], tile[~tile.asks]), _PARTNERS
        ),
        k,
    )


def find_approximate_neighbours(
    vectors: DataFrame, k: int, num_orderings: int = 4
) -> DataFrame:
    """Approximate `find_nearest_neighbours` in linear passes.

    Returned cosine similarities are exact and positive, but closer neighbours may be missed.

    The vectors are first sorted `num_orderings` times, each by a weighted MinHash signature that tends to place
    similar vectors together, and each ordering is split into equal-sized tiles. The neighbours of each vector are
    then compared with each other iteratively until the sum of the top similarities converges (NN-Descent: Dong,
    Charikar and Li, "Efficient K-Nearest Neighbor Graph Construction for Generic Similarity Measures", 2011).
    """
    replicated = vectors.withColumn(
        "order", F.explode(F.sequence(F.lit(1), F.lit(num_orderings)))
    )
    signatures = replicated.select(
        "id", "order", _weighted_minhash_signature(F.col("order")).alias("signature")
    )
    positions = with_row_number(
        signatures, ["order"], ["signature", F.xxhash64("id", "order"), "id"], "place"
    )
    tile_assignments = positions.select(
        "id",
        (F.ceil(F.col("place") / TILE_ROWS) * num_orderings + F.col("order")).alias(
            "tile"
        ),
    )

    search_width = _SEARCH_WIDTH * k
    lookup = Lookup(vectors, "id")
    num_tiles = max(lookup.size.rows * 2 * search_width // TILE_ROWS, 1)
    search_tile = _make_tile_search(search_width)
    graph, cosine_sum = None, 0.0
    for iteration in count():
        new_edges = _group_by_tile(lookup.join(tile_assignments), "tile").applyInPandas(
            lambda tile: search_tile(tile, tile), _PARTNERS
        )
        edges = (
            new_edges if graph is None else new_edges.unionByName(graph.drop("rank"))
        )
        distinct_edges = (
            edges.where(F.col("cosine") > 0)
            .groupBy("id", "neighbour")
            .agg(F.max("cosine").alias("cosine"))
        )
        graph = materialize(_top_k_neighbours(distinct_edges, search_width))
        top_neighbours = graph.where(F.col("rank") <= k)
        previous_sum = cosine_sum
        cosine_sum = top_neighbours.agg(total("cosine")).first()[0]
        if cosine_sum <= previous_sum * (1 + _MIN_GAIN):
            return top_neighbours
        reverse_neighbours = _top_k_neighbours(
            graph.select(
                F.col("neighbour").alias("id"), F.col("id").alias("neighbour"), "cosine"
            ),
            search_width,
        )
        tile_id = F.pmod(F.xxhash64("id", F.lit(iteration)), num_tiles).alias("tile")
        tile_assignments = (
            graph.union(reverse_neighbours)
            .select(tile_id, F.col("neighbour").alias("id"))
            .distinct()
        )


def _group_by_tile(vectors: DataFrame, *tile_cols: str) -> GroupedData:
    return repartition_for_parallelism(vectors, *tile_cols).groupBy(*tile_cols)


def _weighted_minhash_signature(seed: Column) -> Column:
    """Return the dimensions with the smallest exponential draws, using the squared weight as the rate.

    All vectors share the same random number for a given dimension and seed.
    """

    def exponential_draw(dimension: Column, weight: Column) -> Column:
        uniform = (F.pmod(F.xxhash64(dimension, seed), 2**32) + 1) / 2**32
        return F.struct(
            -F.ln(uniform) / (weight * weight), dimension.alias("dimension")
        )

    return F.slice(
        F.sort_array(F.zip_with("dimensions", "weights", exponential_draw))[
            "dimension"
        ],
        1,
        _SIGNATURE_LENGTH,
    )


def _top_k_neighbours(edges: DataFrame, k: int) -> DataFrame:
    ranked = top_n_per_group(edges, ["id"], [F.desc("cosine"), "neighbour"], k)
    return ranked.select("id", "rank", "neighbour", "cosine")


def _make_tile_search(k: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """Build the per-tile neighbour search as a closure, so that it is serialized to the executors by value."""

    def to_dense(vectors: pd.DataFrame, chunk_dimensions: np.ndarray) -> np.ndarray:
        dimensions = np.concatenate(vectors.dimensions.values)
        weights = np.concatenate(vectors.weights.values)
        row_indices = np.repeat(np.arange(len(vectors)), vectors.dimensions.map(len))
        in_chunk = np.isin(dimensions, chunk_dimensions)
        matrix = np.zeros((len(vectors), len(chunk_dimensions)))
        matrix[
            row_indices[in_chunk],
            np.searchsorted(chunk_dimensions, dimensions[in_chunk]),
        ] = weights[in_chunk]
        return matrix

    def search_tile(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        cosines = np.zeros((len(queries), len(candidates)))
        query_dimensions = (
            np.unique(np.concatenate(queries.dimensions.values)) if cosines.size else []
        )
        for start in range(0, len(query_dimensions), _SLAB_DIMENSIONS):
            chunk_dimensions = query_dimensions[start : start + _SLAB_DIMENSIONS]
            cosines += (
                to_dense(queries, chunk_dimensions)
                @ to_dense(candidates, chunk_dimensions).T
            )
        # Take k + 1 because the results may include a self-match.
        top_indices = np.argsort(-cosines, axis=1)[:, : k + 1]
        edges = pd.DataFrame(
            {
                "id": np.repeat(queries.id.values, top_indices.shape[1]),
                "neighbour": candidates.id.values[top_indices.ravel()],
                "cosine": np.take_along_axis(cosines, top_indices, axis=1)
                .ravel()
                .clip(max=1),
            }
        )
        return edges[edges.id != edges.neighbour]

    return search_tile
