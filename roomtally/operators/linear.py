"""Solve many sparse, diagonally dominant systems of linear equations.

Low-degree unknowns are eliminated exactly: in one task if the system fits, and otherwise in a
logarithmic number of join passes until it does. Only a core that is both too large and too dense
for that is solved with distributed conjugate residual iterations (Orthomin(1); Eisenstat, Elman
and Schultz, 1983). These converge for any matrix whose symmetric part is positive definite, and
converge faster on better-connected systems.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomtally.operators.contraction import NODE_KEYS, contract_graph
from roomtally.operators.elimination import solve_system
from roomtally.operators.groups import (
    GroupTransform,
    dispatch_by_group_size,
    join_totals,
)
from roomtally.sources.scratch import LoopState, materialize_lookup, materialize

# A system with this many terms needs about 300 MB of task memory.
MAX_TASK_TERMS = 500_000

# Iteration stops when every value is within this relative error of the exact solution, or both
# are negligible.
TOLERANCE = 1e-5
NEGLIGIBLE_MAGNITUDE = 1e-9


def solve(terms: DataFrame, max_task_terms: int = MAX_TASK_TERMS) -> DataFrame:
    """Solve ``A x = b`` for every ``system``, with one or more right-hand sides.

    Each row of ``terms`` adds ``coefficient`` to ``A[unknown, other]`` and the array
    ``constants`` to ``b[unknown]``. Systems and unknowns are identified by non-null strings. The
    result has ``system``, ``unknown`` and the array ``solution``.
    """
    return _solve_by_size(
        terms, max_task_terms, partial(_solve_by_contraction, limit=max_task_terms)
    )


def _solve_by_size(
    terms: DataFrame, limit: int, large_transform: GroupTransform
) -> DataFrame:
    def solve_in_task(df: DataFrame) -> DataFrame:
        schema = "system string, unknown string, solution array<double>"
        return df.groupBy("system").applyInPandas(solve_system, schema)

    terms = terms.select("system", "unknown", "other", "coefficient", "constants")
    return dispatch_by_group_size(
        terms, ["system"], F.count("*"), limit, solve_in_task, large_transform
    )


def _solve_by_contraction(terms: DataFrame, limit: int) -> DataFrame:
    """Solve by graph contraction and back substitution.

    Each right-hand side becomes a graph where a node's value is the weighted sum of its successors.
    """
    effective_weight = F.col("weight") / (1 - F.zeroifnull("loop"))
    edges, diagonals = _terms_to_links(terms)
    core, layers = contract_graph(
        edges, F.col("first") * effective_weight, F.sum, limit
    )
    core_solution = _solve_by_size(
        _links_to_terms(core, diagonals), limit, _solve_iteratively
    )
    loop = LoopState()
    values = core_solution.select("system", "unknown", F.col("solution")[0])
    values = loop.advance(values.toDF(*NODE_KEYS, "value"))
    for layer in layers:
        targets = values.withColumnRenamed("node", "target")
        successors = layer.outgoing.join(targets, ["graph", "target"], "left")
        substituted = successors.groupBy(NODE_KEYS).agg(
            F.sum(effective_weight * F.coalesce("value", F.lit(1.0)))
        )
        values = loop.advance(values.union(substituted))

    graph_id_parts = F.split("graph", ":", 2)
    values_by_rhs = F.sort_array(
        F.collect_list(F.struct(graph_id_parts[0].cast("int"), "value"))
    )
    unknowns = values.groupBy(
        graph_id_parts[1].alias("system"), F.col("node").alias("unknown")
    )
    return unknowns.agg(values_by_rhs["value"].alias("solution"))


def _terms_to_links(terms: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the equations as edges normalized by their diagonals, along with the diagonals.

    Constants become edges to the external (null) node, whose value is 1.
    """
    graph = F.concat_ws(":", "side", "system").alias("graph")
    exploded = terms.select("*", F.posexplode("constants").alias("side", "constant"))
    graph_terms = exploded.select(
        graph, F.col("unknown").alias("source"), "other", "coefficient", "constant"
    )
    is_diagonal = F.col("source") == F.col("other")
    equations = graph_terms.groupBy("graph", "source").agg(
        F.sum(F.when(is_diagonal, F.col("coefficient"))).alias("diagonal"),
        F.sum("constant").alias("total"),
    )
    constant_edges = equations.selectExpr(
        "graph", "source", "string(NULL)", "total / diagonal"
    )
    off_diagonal = join_totals(
        graph_terms.where(~is_diagonal), equations, ["graph", "source"]
    )
    edges = constant_edges.union(
        off_diagonal.selectExpr("graph", "source", "other", "-coefficient / diagonal")
    )
    return edges.toDF("graph", "source", "target", "weight"), equations


def _links_to_terms(edges: DataFrame, diagonals: DataFrame) -> DataFrame:
    """Convert edges to terms at the original scale to keep the symmetric part positive definite."""
    is_constant = F.col("target").isNull()
    weight = F.col("weight") * F.col("diagonal")
    return join_totals(edges, diagonals, ["graph", "source"]).select(
        F.col("graph").alias("system"),
        F.col("source").alias("unknown"),
        F.coalesce("target", "source").alias("other"),
        F.when(is_constant, F.col("diagonal")).otherwise(-weight).alias("coefficient"),
        F.array(F.when(is_constant, weight).otherwise(0.0)).alias("constants"),
    )


def _solve_iteratively(terms: DataFrame) -> DataFrame:
    """Solve systems with a single right-hand side, using one matrix-vector product per iteration.

    An auxiliary right-hand side of ones (``side`` 1) is solved at the same time. Its solution is
    the amplification factor used to bound the error from the residual.
    """
    problem_keys = ["system", "side"]
    diagonal_entry = F.when(F.col("unknown") == F.col("other"), F.col("coefficient"))
    augmented_rhs = F.array_append("constants", F.zeroifnull(diagonal_entry))
    matrix = materialize(
        terms.groupBy("system", "unknown", "other").agg(
            F.sum("coefficient").alias("coefficient")
        )
    )
    state = (
        terms.select("*", F.posexplode(augmented_rhs).alias("side", "constant"))
        .groupBy(*problem_keys, "unknown")
        .agg(
            F.sum(diagonal_entry).alias("diagonal"), F.sum("constant").alias("residual")
        )
        .withColumn("residual", F.col("residual") / F.col("diagonal"))
        .withColumns(
            dict.fromkeys(("value", "direction", "direction_image"), F.lit(0.0))
        )
    )
    loop = LoopState()
    while True:
        residuals = state.select(
            *problem_keys, F.col("unknown").alias("other"), "residual"
        )
        products = (
            matrix.join(residuals, ["system", "other"])
            .groupBy(*problem_keys, "unknown")
            .agg(F.sum(F.col("coefficient") * F.col("residual")).alias("image"))
        )
        state = loop.advance(
            state.join(products, [*problem_keys, "unknown"]).withColumn(
                "image", F.col("image") / F.col("diagonal")
            )
        )
        if _has_converged(state):
            solution = state.where(F.col("side") == 0)
            return solution.select(
                "system", "unknown", F.array("value").alias("solution")
            )
        state = _minimize_residual(state, problem_keys)


def _has_converged(state: DataFrame) -> bool:
    def abs_for_rhs(rhs_index: int, column: str) -> Column:
        return F.when(F.col("side") == rhs_index, F.abs(column))

    # With auxiliary residuals of at most 0.5, the true amplification is at most twice its estimate.
    error_bound = 2 * F.max(abs_for_rhs(1, "value")) * F.max(abs_for_rhs(0, "residual"))
    allowed_error = TOLERANCE * F.greatest(
        F.min(abs_for_rhs(0, "value")), F.lit(NEGLIGIBLE_MAGNITUDE)
    )
    is_converged = (F.max(abs_for_rhs(1, "residual")) <= 0.5) & (
        error_bound <= allowed_error
    )
    return (
        state.groupBy("system")
        .agg(is_converged.alias("accurate"))
        .where("NOT accurate")
        .isEmpty()
    )


def _minimize_residual(state: DataFrame, problem_keys: list[str]) -> DataFrame:
    """Minimize the residual over the span of the current residual and previous search direction."""

    def dot(left: str, right: str) -> Column:
        return F.sum(F.col("diagonal") * F.col(left) * F.col(right))

    def safe_divide(numerator: Column, denominator: Column) -> Column:
        return F.when(denominator > 0, numerator / denominator).otherwise(0.0)

    cross_term = dot("image", "direction_image")
    beta = safe_divide(cross_term, dot("direction_image", "direction_image"))
    step_numerator = dot("residual", "image") - beta * dot(
        "residual", "direction_image"
    )
    step_size = safe_divide(step_numerator, dot("image", "image") - beta * cross_term)
    factors = materialize_lookup(
        state.groupBy(*problem_keys).agg(beta.alias("turn"), step_size.alias("length"))
    )

    direction = F.col("residual") - F.col("turn") * F.col("direction")
    direction_image = F.col("image") - F.col("turn") * F.col("direction_image")
    return state.join(factors, problem_keys).select(
        *problem_keys,
        "unknown",
        "diagonal",
        (F.col("residual") - F.col("length") * direction_image).alias("residual"),
        (F.col("value") + F.col("length") * direction).alias("value"),
        direction.alias("direction"),
        direction_image.alias("direction_image"),
    )
