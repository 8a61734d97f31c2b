"""Connected components by alternating large-star and small-star (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.frames import aggregate_for_skew_join, materialize_to_scratch
from tillwise.workspace import release_materialized


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return ``(place, component)`` labels for the graph given by ``(left, right)`` edges.

    Each component is identified by its minimum node. That node and isolated nodes are omitted.
    Each step needs only the minimum neighbour per node, which is aggregated before the shuffle,
    so adjacency lists are never collected. Long chains shrink geometrically.
    """
    endpoints = [
        F.greatest("left", "right").alias("high"),
        F.least("left", "right").alias("low"),
    ]
    edges = materialize_to_scratch(
        input_edges.select(*endpoints).where("high > low").distinct()
    )
    while not _is_star_forest(edges):
        edges, previous = materialize_to_scratch(_small_star(_large_star(edges))), edges
        release_materialized(previous)
    return edges.toDF("place", "component")


def with_component(
    df: DataFrame, components: DataFrame, node_col: str = "place"
) -> DataFrame:
    """Add the ``component`` of each node in ``node_col``, defaulting to the node itself."""
    joined = df.join(components.toDF(node_col, "_root"), node_col, "left")
    return joined.withColumn("component", F.coalesce("_root", node_col)).drop("_root")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    minima = aggregate_for_skew_join(
        edges, "high", least=F.min("low")
    ).withColumnRenamed("high", "low")
    return edges.join(minima, "low", "left").select(
        "high", F.coalesce("least", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    joined = edges.join(
        aggregate_for_skew_join(edges, "high", least=F.min("low")), "high"
    )
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined.select(new_high.alias("high"), F.col("least").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour has degree one."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_leaf)")
    nodes = endpoints.groupBy("node").agg(
        F.expr("any(is_leaf) AND count(*) > 1").alias("unsettled")
    )
    return nodes.where("unsettled").count() == 0
