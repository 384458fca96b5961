"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

The number of iterations is logarithmic in the path length, the edge count never grows, and a hub's
neighbours are only aggregated, never collected into a list.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    posexplode,
    when,
)

from tickertrail.operators.joins import salted_join
from tickertrail.sources.scratch import materialize, release_materialized


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Label each ``node`` that has an edge to another with the smallest node of its ``component``."""
    current = materialize(
        edges.filter(col(src_col) != col(dst_col))
        .select(
            greatest(src_col, dst_col).alias("high"),
            least(src_col, dst_col).alias("low"),
        )
        .distinct()
    )
    while not _is_star_forest(current):
        previous = current
        current = materialize(_small_star(_large_star(current)))
        release_materialized(previous)
    node = explode(array("high", "low")).alias("node")
    return current.select(node, col("low").alias("component")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = (
        edges.groupBy("high").agg(F.min("low").alias("least")).toDF("low", "least")
    )
    joined = salted_join(edges, min_neighbours, ["low"], spread_by=["high"], how="left")
    return joined.select("high", coalesce("least", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("least"))
    joined = salted_join(edges, min_neighbours, ["high"], spread_by=["low"])
    new_high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return joined.select(new_high, "least").toDF("high", "low").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    nodes = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = nodes.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("n")
    )
    return degrees.filter((col("is_high") == 1) & (col("n") > 1)).isEmpty()
