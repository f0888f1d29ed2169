"""Connected components by randomised contraction, using only DataFrame operations.

See Bögeholz, Brand and Todor, "In-database connected component analysis" (2020).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablefollow.llm.documents import materialize


def label_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add a ``label`` column to ``nodes(node, ...)`` that identifies each connected component.

    ``edges(a, b)`` holds undirected pairs of longs and may contain duplicates. Each round relabels
    every node with the minimum hash of itself and its neighbours, which merges a constant fraction
    of the nodes regardless of graph topology. XXH64 is a bijection on longs, so labels never
    collide. Aggregations are partial and joins read materialized tables, so Spark can split the
    edges of a high-degree node across tasks.
    """
    mappings = []
    edges = materialize(_deduplicate_edges(edges))
    while not edges.isEmpty():
        directed_edges = edges.selectExpr(
            "inline(array(struct(a, b), struct(b AS a, a AS b)))"
        )
        min_hash = F.min(F.least(F.xxhash64("a"), F.xxhash64("b"))).alias("new")
        mapping = materialize(
            directed_edges.groupBy(F.col("a").alias("old")).agg(min_hash)
        )
        edges = materialize(
            _deduplicate_edges(
                _relabel_nodes(_relabel_nodes(edges, "a", mapping), "b", mapping)
            )
        )
        mappings.append(mapping)

    composed = None
    for rounds_after, mapping in enumerate(reversed(mappings)):
        composed = (
            mapping
            if composed is None
            else _relabel_nodes(mapping, "new", composed, rounds_after)
        )
    labelled = nodes.withColumn("label", F.col("node"))
    return (
        labelled
        if composed is None
        else _relabel_nodes(labelled, "label", composed, len(mappings))
    )


def _relabel_nodes(
    df: DataFrame, column: str, mapping: DataFrame, rounds: int = 1
) -> DataFrame:
    """Apply a label mapping spanning ``rounds`` rounds. Isolated nodes are hashed once per round."""
    fallback_label = F.col(column)
    for _ in range(rounds):
        fallback_label = F.xxhash64(fallback_label)
    lookup = mapping.select(F.col("old").alias(column), F.col("new").alias("renamed"))
    joined = df.join(lookup, column, "left")
    return joined.withColumn(column, F.coalesce("renamed", fallback_label)).drop(
        "renamed"
    )


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )
