"""Weighted PageRank, run to convergence.

When dangling nodes distribute their score uniformly, PageRank is the solution of
``x = 1 + damping * inflow``, normalized to sum to 1. Each iteration then needs one join and one
sum, with no global aggregate. Small closed loops in the graph slow down plain power iteration, so
every few iterations the scores are replaced by the combination of recent iterates with the smallest
residual (reduced rank extrapolation; Sidi, 2008). This needs about a third as many iterations.
"""

import math
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, greatest, lit, when, zeroifnull

from tickertrail.operators.joins import salted_join
from tickertrail.sources.scratch import materialize, release_materialized

DAMPING = 0.85
TOLERANCE = 1e-9
# If any node's out-degree exceeds this, each iteration uses a salted join to mitigate the skew.
HUB_EDGE_THRESHOLD = 100_000
_STEPS_PER_CYCLE = 10
_MAX_CYCLES = 100


def pagerank(
    edges: DataFrame,
    damping: float = DAMPING,
    tolerance: float = TOLERANCE,
    hub_edges: int = HUB_EDGE_THRESHOLD,
) -> DataFrame:
    """Compute a ``score`` per ``node`` from distinct (``source``, ``target``, ``weight``) edges.

    The edges are read several times, so they should be materialized. Iteration stops once the
    relative change in every score is at most ``tolerance``.
    """
    nodes = edges.select(explode(array("source", "target")).alias("node")).distinct()
    transitions = materialize(_build_transitions(edges, nodes, damping))
    has_hub = (
        not transitions.groupBy("node")
        .count()
        .filter(col("count") > hub_edges)
        .isEmpty()
    )
    scores = transitions.filter(col("share").isNull()).select(
        "node", lit(1.0).alias("score")
    )

    last_change = math.inf
    extrapolate = True
    to_release = []
    for _ in range(_MAX_CYCLES):
        history = materialize(_run_power_iterations(scores, transitions, has_hub))
        release_materialized(*to_release)
        to_release = [history]
        iterates = [col(name) for name in history.columns[1:]]
        metrics = _measure_convergence(history, iterates)
        if metrics.worst is None or metrics.worst <= tolerance:
            release_materialized(transitions)
            return history.select("node", (iterates[-1] / metrics.total).alias("score"))
        # Power iteration guarantees this convergence rate; fall back to it if the rate is not met.
        extrapolate &= metrics.change <= last_change * damping**_STEPS_PER_CYCLE
        last_change = metrics.change
        score = (
            _extrapolate_scores(iterates[1:], metrics.products)
            if extrapolate
            else iterates[-1]
        )
        scores = history.select("node", score.alias("score"))
    raise RuntimeError(f"PageRank did not reach a tolerance of {tolerance}")


def _build_transitions(edges: DataFrame, nodes: DataFrame, damping: float) -> DataFrame:
    """Return each edge's damped ``share`` of its source's score, plus null-share self-loops."""
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("total"))
    shares = salted_join(edges, out_weights, ["source"], spread_by=["target"]).select(
        col("source").alias("node"),
        "target",
        (damping * col("weight") / col("total")).alias("share"),
    )
    return shares.unionByName(
        nodes.withColumn("target", col("node")), allowMissingColumns=True
    )


def _run_power_iterations(
    scores: DataFrame, transitions: DataFrame, has_hub: bool
) -> DataFrame:
    """Run one cycle and return each node's initial score and its score after every iteration.

    Self-loops carry the earlier scores forward. Without a hub, the transitions are shuffled once
    for all iterations, and each aggregation's output is already partitioned for the next join.
    """
    history = scores.toDF("node", "score_0")
    is_self_loop = col("share").isNull()
    for step in range(1, _STEPS_PER_CYCLE + 1):
        if has_hub:
            messages = salted_join(transitions, history, ["node"], spread_by=["target"])
        else:
            messages = transitions.join(history.hint("merge"), "node")
        score_cols = history.columns[1:]
        inflow = zeroifnull(F.sum(col("share") * col(score_cols[-1])))
        history = messages.groupBy(col("target").alias("node")).agg(
            *[F.sum(when(is_self_loop, col(name))).alias(name) for name in score_cols],
            (1 + inflow).alias(f"score_{step}"),
        )
    return history


def _measure_convergence(history: DataFrame, iterates: list[Column]) -> Row:
    """Return the last iteration's convergence metrics and the inner products of all deltas."""
    deltas = [after - before for before, after in zip(iterates, iterates[1:])]
    inner_products = [F.sum(a * b) for a, b in combinations_with_replacement(deltas, 2)]
    return history.agg(
        F.sum(iterates[-1]).alias("total"),
        F.sum(F.abs(deltas[-1])).alias("change"),
        F.max(F.abs(deltas[-1]) / greatest(iterates[-1], lit(1.0))).alias("worst"),
        array(*inner_products).alias("products"),
    ).first()


def _extrapolate_scores(iterates: list[Column], inner_products: list[float]) -> Column:
    """Combine the iterates using weights that sum to 1 and minimize the combined delta's norm."""
    size = len(iterates)
    gram = np.zeros((size, size))
    gram[np.triu_indices(size)] = inner_products
    gram += np.triu(gram, 1).T
    norms = np.sqrt(np.diag(gram))
    scaled = gram / np.outer(norms, norms) + 1e-14 * np.eye(size)
    weights = np.linalg.solve(scaled, 1 / norms) / norms
    return sum(
        iterate * float(w) for iterate, w in zip(iterates, weights / weights.sum())
    )
