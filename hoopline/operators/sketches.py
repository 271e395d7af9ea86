"""Approximate aggregations using mergeable sketches, so no group is sorted or collected."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hoopline.functions.sql import aliased_columns
from hoopline.operators.grading import GRADED_TARGETS
from hoopline.operators.players import COMBINED_STATS


def _approx_percentiles_sql(
    expr: str, percentiles: Sequence[int], rank_error: float
) -> str:
    quantiles = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    return f"percentile_approx({expr}, array({quantiles}), {round(1 / rank_error)})"


def estimate_error_quantiles(
    graded_forecasts: DataFrame,
    percentiles: Sequence[int] = (50, 80, 95, 99),
    rank_error: float = 0.0002,
) -> DataFrame:
    """Estimate percentiles of the absolute forecast error per season and target."""
    percentile_exprs = {
        target: _approx_percentiles_sql(
            f"abs({target} - actual_{name})", percentiles, rank_error
        )
        for target, name in GRADED_TARGETS.items()
    }
    error_map_expr = (
        f"map_from_arrays(array({', '.join(map(str, percentiles))}), errors)"
    )
    return (
        graded_forecasts.groupBy("season")
        .agg(*aliased_columns(games="count(*)"), *aliased_columns(percentile_exprs))
        .unpivot(["season", "games"], list(percentile_exprs), "target", "errors")
        .selectExpr("*", f"explode({error_map_expr}) AS (pct, abs_error)")
        .select("season", "target", "pct", "games", "abs_error")
    )


def estimate_player_percentiles(
    player_games: DataFrame,
    percentiles: Sequence[int] = (25, 50, 75, 90),
    rank_error: float = 0.002,
) -> DataFrame:
    """Estimate percentiles of points and of points + rebounds + assists per season and team.

    Stat lines with no minutes played are excluded.
    """
    stats = {"points": "CAST(points AS BIGINT)", "pra": COMBINED_STATS["pra"]}
    summary_exprs = {
        stat: f"struct(min({expr}) AS lowest, max({expr}) AS highest,"
        f" {_approx_percentiles_sql(expr, percentiles, rank_error)} AS marks)"
        for stat, expr in stats.items()
    }
    return (
        player_games.filter("minutes_played > 0")
        .groupBy("season", "team_code")
        .agg(*aliased_columns(line_count="count(*)"), *aliased_columns(summary_exprs))
        .unpivot(["season", "team_code", "line_count"], list(stats), "stat", "summary")
        .selectExpr(
            "season",
            "team_code",
            "stat",
            "line_count",
            "summary.lowest",
            "summary.highest",
            *(
                f"CAST(summary.marks[{i}] AS DOUBLE) AS p{p}"
                for i, p in enumerate(percentiles)
            ),
        )
    )


def estimate_distinct_players(
    player_games: DataFrame, precision_bits: int = 14
) -> DataFrame:
    """Estimate distinct player and game counts per team and season, per season, and overall.

    Sketches are built once per team and season, then merged for the rollups. A theta sketch is
    exact up to 2 ** `precision_bits` values, and its estimate does not depend on row order.
    """
    sketch_exprs = {
        "players": f"theta_sketch_agg(player_id, {precision_bits})",
        "games": f"theta_sketch_agg(game_id, {precision_bits})",
    }
    team_sketches_df = player_games.groupBy("season", "team_code").agg(
        *aliased_columns(sketch_exprs, lines="count(*)")
    )
    rollup_exprs = {"line_count": "sum(lines)"} | {
        name: f"theta_sketch_estimate(theta_union_agg({name}, {precision_bits}))"
        for name in sketch_exprs
    }
    return (
        team_sketches_df.rollup("season", "team_code")
        .agg(*aliased_columns(level="grouping_id()"), *aliased_columns(rollup_exprs))
        .selectExpr(
            "CASE level WHEN 0 THEN 'team' WHEN 1 THEN 'season' ELSE 'total' END AS grain",
            "if(level <= 1, season, -1) AS season",
            "if(level = 0, team_code, 'ALL') AS team_code",
            *rollup_exprs,
        )
    )
