"""Team ratings from point margins, adjusted for strength of schedule.

The strengths s satisfy one equation per team:

    s * (games + prior_games) = margin_sum + the sum of the opponents' s over its games

The system is symmetric positive definite, so the conjugate gradient method converges in far fewer
iterations than repeated averaging. The single-reduction variant of Chronopoulos and Gear (1989)
makes each iteration one Spark job: a join with the pairings, an aggregation by team, and a write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from hoopline.functions.sql import aliased_columns
from hoopline.operators.joins import skew_join, union_all
from hoopline.sources.scratch import materialize

AVERAGE_RATING = 100

# Per-team solver state: the matrix diagonal, the current solution (`strength`), its residual, the
# search direction, and the system matrix times that direction (`response`).
_STATE_COLUMNS = (
    "games",
    "margin_sum",
    "diagonal",
    "strength",
    "residual",
    "direction",
    "response",
)


def compute_adjusted_ratings(
    matchups: DataFrame,
    prior_games: int = 5,
    tolerance: float = 1e-6,
    max_passes: int = 500,
) -> DataFrame:
    """Compute each team's rating and mean opponent rating, accurate to within `tolerance`.

    `prior_games` shrinks teams with few games towards the average. Home advantage is ignored.
    """
    pairings = materialize(_aggregate_pairings(matchups), "pairings")
    state = (
        pairings.groupBy("team_code")
        .agg(*aliased_columns(games="sum(meetings)", margin_sum="sum(margin)"))
        .select(
            "*",
            *aliased_columns(
                diagonal=f"games + {prior_games}D",
                residual="CAST(margin_sum AS DOUBLE)",
            ),
            *aliased_columns(strength="0D", direction="0D", response="0D"),
        )
    )
    step_size, prev_squared_norm = 1.0, None
    for _ in range(max_passes):
        state, metrics = _apply_system(state, pairings)
        # The matrix is diagonally dominant by a margin of `prior_games`, which bounds the error.
        if metrics["worst"] <= tolerance * prior_games:
            return _extract_ratings(state)
        momentum = metrics["fit"] / prev_squared_norm if prev_squared_norm else 0.0
        step_size = metrics["fit"] / (
            metrics["curvature"] - momentum * metrics["fit"] / step_size
        )
        state = _update_solver_state(state, step_size, momentum)
        prev_squared_norm = metrics["fit"]
    raise RuntimeError(f"The ratings did not converge in {max_passes} passes")


def _aggregate_pairings(matchups: DataFrame) -> DataFrame:
    """Return the game count and the team's total margin for each (team, opponent) pair."""
    margin = "CAST(home_points AS BIGINT) - visitor_points"
    stack_args = (
        f"home_code, visitor_code, {margin}, visitor_code, home_code, -({margin})"
    )
    return (
        matchups.selectExpr(f"stack(2, {stack_args}) AS (team_code, opponent, margin)")
        .groupBy("team_code", "opponent")
        .agg(*aliased_columns(meetings="count(*)", margin="sum(margin)"))
    )


def _apply_system(
    state: DataFrame, pairings: DataFrame
) -> tuple[DataFrame, dict[str, float]]:
    """Multiply the system matrix by the preconditioned residuals.

    Returns the materialized state with the result in `product`, and the aggregate solver metrics.
    """
    scaled_residuals = state.selectExpr(
        "team_code AS opponent", "residual / diagonal AS scaled"
    )
    opponent_terms = skew_join(pairings, scaled_residuals, ["opponent"]).selectExpr(
        "team_code", "meetings * scaled AS pull"
    )
    products = (
        union_all([state, opponent_terms])
        .groupBy("team_code")
        .agg(
            *aliased_columns(
                {name: f"max({name})" for name in _STATE_COLUMNS},
                product="max(residual) - sum(pull)",
            )
        )
    )
    materialized = materialize(products, "ratings")
    metrics = aliased_columns(
        fit="sum(residual * residual / diagonal)",
        curvature="sum(product * residual / diagonal)",
        worst="coalesce(max(abs(residual)), 0)",
    )
    return materialized, materialized.agg(*metrics).first().asDict()


def _update_solver_state(
    state: DataFrame, step_size: float, momentum: float
) -> DataFrame:
    direction = f"residual / diagonal + {momentum!r}D * direction"
    response = f"product + {momentum!r}D * response"
    return state.select(
        "team_code",
        "games",
        "margin_sum",
        "diagonal",
        *aliased_columns(
            strength=f"strength + {step_size!r}D * ({direction})",
            residual=f"residual - {step_size!r}D * ({response})",
            direction=direction,
            response=response,
        ),
    )


def _extract_ratings(state: DataFrame) -> DataFrame:
    """Convert the solver state to ratings.

    Total opponent strength is derived from each team's own equation, which avoids another join.
    """
    opponent_strength_sum = "strength * diagonal - margin_sum + residual"
    return state.select(
        "team_code",
        "games",
        "margin_sum",
        *aliased_columns(
            rating=f"{AVERAGE_RATING} + strength",
            opponent_rating=f"{AVERAGE_RATING} + ({opponent_strength_sum}) / games",
        ),
    )
