"""PageRank centrality on the name co-occurrence graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from namewatch.graph.names import NameGraph
from namewatch.plans.joins import Lookup
from namewatch.plans.lineage import materialize

# Number of iterations between score checkpoints, which bounds recomputation after an executor is lost.
_CHECKPOINT_INTERVAL = 4


def pagerank(
    graph: NameGraph, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute weighted PageRank and return (name, degree, score). Scores sum to 1.

    If the scores are small enough to broadcast, each iteration shuffles only partial sums, never the edges.
    Otherwise, the iterations between two checkpoints reuse a single shuffle of the edges.
    """
    uniform_score = 1 / max(graph.nodes.size.rows, 1)
    contribution = F.col("score") * F.col("weight") / F.col("strength")
    score = (1 - damping) * uniform_score + damping * F.sum(contribution)

    scores = graph.nodes.table.select("node", F.lit(uniform_score).alias("score"))
    for iteration in range(1, iterations + 1):
        scored_edges = Lookup(scores, "node", graph.nodes.size).join(
            graph.links, stored=True
        )
        scores = scored_edges.groupBy(F.col("neighbour").alias("node")).agg(
            score.alias("score")
        )
        if iteration % _CHECKPOINT_INTERVAL == 0:
            scores = materialize(scores)
    return graph.nodes.table.join(scores, "node").select("name", "degree", "score")
