"""Similarity search and clustering of feeds based on the names they mention."""

import logging

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from namewatch.learning.vectors import find_approximate_neighbours, build_unit_vectors
from namewatch.operators.dictionary import Dictionary
from namewatch.operators.profiles import count_names_per_feed
from namewatch.plans.joins import Lookup
from namewatch.plans.lineage import materialize
from namewatch.plans.ordering import with_row_number

log = logging.getLogger(__name__)

_MAX_ITERATIONS = 100
# k-means can leave a cluster empty. If so, it is restarted with a different seed, up to this many attempts in total.
_MAX_STARTS = 10


def find_similar_feeds(
    posts: DataFrame, dictionary: Dictionary, k: int = 5, min_names: int = 5
) -> DataFrame:
    """Return (feed_url, rank, neighbour_url, cosine): up to `k` neighbours per feed with at least `min_names` names."""
    vectors = build_unit_vectors(
        count_names_per_feed(posts, dictionary),
        "feed_url",
        F.xxhash64("name"),
        F.col("n_posts"),
    )
    eligible = materialize(vectors.filter(F.array_size("dimensions") >= min_names))
    return find_approximate_neighbours(eligible, k).toDF(
        "feed_url", "rank", "neighbour_url", "cosine"
    )


def cluster_feeds(
    posts: DataFrame, dictionary: Dictionary, num_clusters: int = 12
) -> DataFrame:
    """Run k-means on the feeds' unit vectors of posts per name, returning (feed_url, n_names, cluster_no, distance)."""
    names = dictionary.table.select("name").distinct()
    name_indices = dictionary.derive(
        with_row_number(names, [], ["name"], "number", at_most=dictionary.size.rows)
    )
    indexed_counts = name_indices.join(count_names_per_feed(posts, dictionary))
    vectors = build_unit_vectors(
        indexed_counts, "feed_url", (F.col("number") - 1).cast("int"), F.col("n_posts")
    )
    assignments = materialize(
        _assign_clusters(
            _with_features(vectors, dictionary.size.rows), num_clusters
        ).drop("features")
    )
    return _with_distance(assignments).withColumnRenamed("id", "feed_url")


def _with_features(vectors: DataFrame, num_features: int) -> DataFrame:
    """Add an MLlib `features` column by writing VectorUDT's underlying struct and reading it back as the UDT."""
    fields = [
        F.lit(0).cast("tinyint"),
        F.lit(num_features),
        F.col("dimensions"),
        F.col("weights"),
    ]
    sparse_vector = F.struct(
        *(field.alias(name) for field, name in zip(fields, VectorUDT.sqlType().names))
    )
    schema = StructType(list(vectors.schema)).add("features", VectorUDT())
    return materialize(vectors.withColumn("features", sparse_vector), read_as=schema)


def _assign_clusters(vectors: DataFrame, num_clusters: int) -> DataFrame:
    """Add `cluster_no`. Vectors are deduplicated before fitting and weighted by their count."""
    distinct_vectors = materialize(
        vectors.groupBy("dimensions", "weights").agg(
            F.first("features").alias("features"), F.count("*").alias("n")
        )
    )
    k = min(num_clusters, distinct_vectors.count())
    if k < 2:
        return vectors.withColumn("cluster_no", F.lit(0))
    for attempt in range(1, _MAX_STARTS + 1):
        params = {
            "k": k,
            "seed": attempt,
            "initSteps": 2 * attempt,
            "maxIter": _MAX_ITERATIONS,
        }
        model = KMeans(weightCol="n", predictionCol="cluster_no", **params).fit(
            distinct_vectors
        )
        if sum(size > 0 for size in model.summary.clusterSizes) == k:
            break
    else:
        log.warning("k-means left some of its %d clusters empty", k)
    return model.transform(vectors)


def _with_distance(assignments: DataFrame) -> DataFrame:
    """Compute each unit vector's distance to its cluster centroid, using |x - m|^2 = 1 - 2 x.m + |m|^2."""
    cluster_sizes = F.broadcast(assignments.groupBy("cluster_no").count())
    components = assignments.select(
        "id", "cluster_no", F.inline(F.arrays_zip("dimensions", "weights"))
    ).withColumn("cell", F.struct("cluster_no", "dimensions"))
    centroids = materialize(
        components.join(cluster_sizes, "cluster_no")
        .groupBy("cell")
        .agg(F.sum(F.col("weights") / F.col("count")).alias("mean"))
    )
    mean = F.col("mean")
    squared_norms = F.broadcast(
        centroids.groupBy("cell.cluster_no").agg(
            F.sum(mean * mean).alias("squared_length")
        )
    )
    squared_distance = 1 - 2 * F.col("product") + F.col("squared_length")
    return (
        Lookup(centroids, "cell")
        .join(components, stored=True)
        .groupBy("id", "cluster_no")
        .agg(
            F.count("*").alias("n_names"),
            F.sum(F.col("weights") * mean).alias("product"),
        )
        .join(squared_norms, "cluster_no")
        .select(
            "id",
            "n_names",
            "cluster_no",
            F.sqrt(F.greatest(squared_distance, F.lit(0.0))).alias("distance"),
        )
    )
