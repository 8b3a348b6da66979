"""Iterative solver for linear systems on a weighted graph, where each node's value depends on its neighbours'."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorebook.operators.frames import materialize, union_all
from scorebook.operators.joins import prepare_repeated_join
from scorebook.sinks.folders import short_lived_scratch

MAX_ITERATIONS = 500
# Values smaller than this in magnitude use an absolute rather than a relative tolerance.
_NEGLIGIBLE = 1e-9


def solve_linked_values(
    nodes: DataFrame, edges: DataFrame, *, anchor: float, start: float, tolerance: float
) -> DataFrame:
    """Solve ``anchor * value + sum(weight * (value - value of other)) = constant`` for every node.

    Uses the Chronopoulos and Gear (1989) variant of conjugate gradient with a Jacobi (diagonal) preconditioner, which
    needs one join per iteration. Unlike fixed-point iteration, it converges quickly when a few nodes have most of the
    edges. Each value's error is bounded by the maximum residual divided by ``anchor``, so the stopping criterion
    guarantees the tolerance.

    Args:
        nodes: Columns ``node``, ``constant`` and ``degree`` (the sum of the node's edge weights).
        edges: Columns ``node``, ``other`` and a positive ``weight``. Every edge must appear in both directions.
        anchor: The regularization weight added to the diagonal. Must be positive.
        start: The initial guess for every value.
        tolerance: The maximum relative error allowed in any value.

    Returns:
        A DataFrame with columns ``node`` and ``value``.
    """
    with short_lived_scratch(nodes.sparkSession):
        return materialize(
            _run_conjugate_gradient(nodes, edges, anchor, start, tolerance),
            lasting=True,
        )


def _run_conjugate_gradient(
    nodes: DataFrame, edges: DataFrame, anchor: float, start: float, tolerance: float
) -> DataFrame:
    join_edges = prepare_repeated_join(
        materialize(edges.select("node", "other", "weight")), "other", like=nodes
    )
    residual = F.col("residual")
    preconditioned_residual = residual / (F.col("degree") + anchor)
    state = nodes.select(
        "node",
        "degree",
        F.lit(start).alias("value"),
        (F.col("constant") - anchor * start).alias("residual"),
        F.lit(0.0).alias("direction"),
        F.lit(0.0).alias("direction_effect"),
    )
    prev_gamma = alpha = None
    for _ in range(MAX_ITERATIONS):
        neighbour_residuals = state.select(
            F.col("node").alias("other"), preconditioned_residual.alias("offer")
        )
        messages = join_edges(neighbour_residuals).selectExpr(
            "node", "weight * offer AS pull"
        )
        # ``effect`` is the system matrix times the preconditioned residual. Each node has exactly one state row.
        matvec = F.max("residual") - F.coalesce(F.sum("pull"), F.lit(0.0))
        state_aggs = (
            F.max(name).alias(name) for name in state.columns if name != "node"
        )
        state = materialize(
            union_all([state, messages])
            .groupBy("node")
            .agg(*state_aggs, matvec.alias("effect"))
        )
        gamma, delta, max_residual, min_abs_value = state.select(
            F.sum(preconditioned_residual * residual),
            F.sum(preconditioned_residual * F.col("effect")),
            F.max(F.abs(residual)),
            F.min(F.abs("value")),
        ).first()
        if not gamma or max_residual / anchor <= tolerance * max(
            min_abs_value, _NEGLIGIBLE
        ):
            return state.select("node", "value")
        beta = gamma / prev_gamma if prev_gamma else 0.0
        alpha = gamma / (delta - (beta * gamma / alpha if alpha else 0.0))
        prev_gamma = gamma
        direction = preconditioned_residual + beta * F.col("direction")
        direction_matvec = F.col("effect") + beta * F.col("direction_effect")
        state = state.select(
            "node",
            "degree",
            (F.col("value") + alpha * direction).alias("value"),
            (residual - alpha * direction_matvec).alias("residual"),
            direction.alias("direction"),
            direction_matvec.alias("direction_effect"),
        )
    raise RuntimeError(
        f"The values did not reach a relative error of {tolerance} in {MAX_ITERATIONS} iterations."
    )
