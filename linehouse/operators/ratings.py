"""Fit least-squares ratings to observed pairwise differences, with a unit ridge penalty.

The minimizer solves ``(L + I) r = b``, where ``L`` is the Laplacian of the comparison graph and ``b``
holds each node's summed differences. The solver is conjugate gradient with a diagonal preconditioner.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct, zeroifnull

from linehouse.session import checkpoint, checkpoint_with_metrics, task_count

_NODE_KEYS = ["league", "node"]


def fit_ridge_ratings(
    comparisons: DataFrame, tolerance: float = 1e-11, max_steps: int = 1000
) -> DataFrame:
    """Minimize the sum of ``(rating[first] - rating[second] - difference)**2`` and of all ``rating**2``.

    ``comparisons`` has the string columns ``league``, ``first`` and ``second``, plus ``difference``.
    The result has ``league``, ``node``, ``n_comparisons`` and ``rating``. Repeated pairs are aggregated
    and partitioned once. Each iteration is then one query that joins nodes to edges and computes four sums.
    Raises ``ArithmeticError`` if the relative residual does not reach ``tolerance`` within ``max_steps`` iterations.
    """
    directed_edges = array(
        struct(
            col("first").alias("node"),
            col("second").alias("other"),
            col("difference").alias("lead"),
        ),
        struct(
            col("second").alias("node"),
            col("first").alias("other"),
            (-col("difference")).alias("lead"),
        ),
    )
    edges = checkpoint(
        comparisons.select("league", inline(directed_edges))
        .groupBy(*_NODE_KEYS, "other")
        .agg(count("*").alias("weight"), F.sum("lead").alias("lead"))
    )
    edges = (
        edges.repartition(task_count(edges.sparkSession), *_NODE_KEYS)
        .sortWithinPartitions(*_NODE_KEYS)
        .persist()
    )
    try:
        return _solve_conjugate_gradient(edges, tolerance, max_steps)
    finally:
        edges.unpersist()


def _solve_conjugate_gradient(
    edges: DataFrame, tolerance: float, max_steps: int
) -> DataFrame:
    diagonal, residual, direction, matvec = (
        col(name) for name in ("diagonal", "residual", "direction", "pull")
    )
    state = (
        edges.groupBy(*_NODE_KEYS)
        .agg((F.sum("weight") + 1).alias("diagonal"), F.sum("lead").alias("residual"))
        .withColumns({"rating": lit(0.0), "direction": residual / diagonal})
    )
    # The last two sums give the error after the update, which avoids a second pass per iteration.
    terms = (
        residual * residual / diagonal,
        direction * matvec,
        residual * matvec / diagonal,
        matvec * matvec / diagonal,
    )
    inner_products = [zeroifnull(F.sum(term)) for term in terms]
    initial_error = None
    for _ in range(max_steps):
        state, (error, curvature, cross_term, matvec_norm_sq) = checkpoint_with_metrics(
            _with_matvec_product(state, edges), *inner_products
        )
        initial_error = error if initial_error is None else initial_error
        if error <= initial_error * tolerance**2:
            return state.select(
                *_NODE_KEYS, (diagonal - 1).alias("n_comparisons"), "rating"
            )
        step_size = error / curvature
        next_error = max(
            error - 2 * step_size * cross_term + step_size**2 * matvec_norm_sq, 0.0
        )
        state = state.select(
            *_NODE_KEYS,
            diagonal,
            (residual - step_size * matvec).alias("residual"),
            (col("rating") + step_size * direction).alias("rating"),
            (
                (residual - step_size * matvec) / diagonal
                + next_error / error * direction
            ).alias("direction"),
        )
    raise ArithmeticError(f"The ratings have not converged after {max_steps} steps")


def _with_matvec_product(state: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``pull``, the matrix-vector product ``(L + I) direction``, computed by message passing along the edges."""
    joined = state.join(edges.hint("merge"), _NODE_KEYS)
    messages = joined.selectExpr(
        "league", "other AS node", "-weight * direction AS pull"
    )
    contributions = state.selectExpr("*", "diagonal * direction AS pull").unionByName(
        messages, allowMissingColumns=True
    )
    return contributions.groupBy(*_NODE_KEYS).sum().toDF(*contributions.columns)
