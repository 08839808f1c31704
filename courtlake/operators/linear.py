"""A join-based solver for large, sparse systems of linear equations."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from courtlake.sources.scratch import materialize

MAX_ITERATIONS = 500
# Floor on the tolerance scale, so near-zero or negative solutions can still converge.
MIN_SCALE = 1e-4


def solve_conjugate_gradient(
    equations: DataFrame, edges: DataFrame, tolerance: float
) -> DataFrame:
    """Solve ``diagonal * x - sum(weight * x of neighbour) = target`` for every ``node``.

    ``equations`` has ``node``, ``diagonal``, an initial guess ``x`` and its ``residual`` (target
    minus left-hand side). ``edges`` has ``node``, ``neighbour`` and ``weight`` and lists each edge
    in both directions; a node's weights must sum to less than its diagonal. Returns ``node`` and
    ``x`` once no residual exceeds ``tolerance`` times the smallest ``x``.

    Uses the Chronopoulos and Gear (1989) variant of conjugate gradient with a diagonal
    preconditioner. Each iteration needs one join and one aggregation, and its two inner products
    are observed while its checkpoint is written. Terms of high-degree nodes are aggregated
    map-side, and a few such nodes add only a few iterations.
    """
    state = equations.selectExpr(
        "node", "diagonal", "x", "residual", "0D AS step", "0D AS image"
    )
    prev_gamma = alpha = None
    for _ in range(MAX_ITERATIONS):
        state, metrics = _multiply_matrix_vector(state, edges)
        if metrics["worst"] <= tolerance * metrics["smallest"]:
            return state.select("node", "x")
        gamma = metrics["energy"]
        curvature = metrics["curvature"]
        beta = 0.0
        if prev_gamma:
            beta = gamma / prev_gamma
            curvature -= beta * gamma / alpha
        prev_gamma, alpha = gamma, gamma / curvature
        state = _conjugate_gradient_step(state, beta, alpha)
    raise ArithmeticError(
        f"no solution within {tolerance} after {MAX_ITERATIONS} steps"
    )


def _multiply_matrix_vector(
    state: DataFrame, edges: DataFrame
) -> tuple[DataFrame, dict]:
    """Add ``product`` (matrix times preconditioned residual) and collect convergence metrics."""
    state = state.withColumn("scaled", F.expr("residual / diagonal"))
    off_diagonal_terms = edges.join(
        state.selectExpr("node AS neighbour", "scaled"), "neighbour"
    ).selectExpr("node", "-weight * scaled AS product")
    diagonal_terms = state.withColumn("product", F.col("residual"))
    observation = Observation()
    result = (
        diagonal_terms.unionByName(off_diagonal_terms, allowMissingColumns=True)
        .groupBy("node")
        .agg(
            *[
                F.expr(f"sum({name}) AS {name}")
                for name in diagonal_terms.columns
                if name != "node"
            ]
        )
        .observe(
            observation,
            F.expr("sum(scaled * residual) AS energy"),
            F.expr("sum(scaled * product) AS curvature"),
            F.expr("nvl(max(abs(residual)), 0) AS worst"),
            F.greatest(F.min("x"), F.lit(MIN_SCALE)).alias("smallest"),
        )
    )
    return materialize(result), observation.get


def _conjugate_gradient_step(state: DataFrame, beta: float, alpha: float) -> DataFrame:
    """Step along the next conjugate direction; ``image`` is the matrix times that direction."""
    direction_sql = f"(scaled + {beta!r}D * step)"
    image_sql = f"(product + {beta!r}D * image)"
    return state.selectExpr(
        "node",
        "diagonal",
        f"x + {alpha!r}D * {direction_sql} AS x",
        f"residual - {alpha!r}D * {image_sql} AS residual",
        f"{direction_sql} AS step",
        f"{image_sql} AS image",
    )
