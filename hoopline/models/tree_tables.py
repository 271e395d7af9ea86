"""Single-target forests exported as a node table, for inspecting what drives each target."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopline.functions.sql import aliased_columns
from hoopline.models.encoding import TeamEncoding
from hoopline.models.features import (
    TEAM_CODE_FEATURES,
    FEATURE_COLUMNS,
    TRAIN,
    numeric_features,
)
from hoopline.models.forest import DEFAULT_FOREST, Forests, ForestSettings, to_examples
from hoopline.models.training import SplitGames
from hoopline.schemas import TableSpec

INSPECTED_TARGETS = (
    "home_points",
    "visitor_points",
    "home_plusminus",
    "visitor_plusminus",
)

FOREST_NODES = TableSpec(
    "forest_nodes",
    {
        "target": "STRING",
        "tree": "INT",
        "node_path": "STRING",
        "feature_name": "STRING",
        "threshold": "DOUBLE",
        "samples": "BIGINT",
        "mean_value": "DOUBLE",
    },
    key=("target", "tree", "node_path"),
)


def fit_target_forests(
    games: DataFrame,
    settings: ForestSettings = DEFAULT_FOREST,
    targets: Sequence[str] = INSPECTED_TARGETS,
) -> Forests:
    """Fit one forest per target, keyed by target name, on the training rows' `FEATURE_COLUMNS`."""
    split_games = SplitGames.of(games, targets)
    encoding = TeamEncoding.learn(split_games.rows, split_games.means)
    encoded = encoding.apply(split_games.rows.filter(TRAIN), learned_from=True)
    stack_args = (
        f"'{t}', double({t}), {', '.join(TeamEncoding.inputs(t).values())}"
        for t in targets
    )
    unpivoted = encoded.select(
        "game_id",
        *aliased_columns(numeric_features()),
        F.expr(f"stack({len(targets)}, {', '.join(stack_args)})").alias(
            "target", "label", *TEAM_CODE_FEATURES
        ),
    )
    return Forests.grow(
        to_examples(unpivoted, FEATURE_COLUMNS, ["label"], "target"),
        "game_id",
        settings,
    )


def forest_nodes(forests: Forests) -> DataFrame:
    """Return one `FOREST_NODES` row per node from `fit_target_forests`, plus its split `gain`.

    `node_path` is the path from the root: 'L' for values up to the threshold, 'R' for greater ones.
    `samples` counts the node's bootstrap rows. `feature_name` is null for leaves. `threshold` is
    null for splits on a team code, since it applies to the encoded value rather than the code.
    """
    feature_name = f"get(array{FEATURE_COLUMNS!r}, int(input))"
    return forests.nodes().select(
        *aliased_columns(
            target="forest",
            tree="int(tree)",
            node_path="translate(substr(bin(node), 2), '01', 'LR')",
            feature_name=feature_name,
            threshold=f"CASE WHEN {feature_name} NOT IN {TEAM_CODE_FEATURES!r} THEN threshold END",
            samples="samples",
            mean_value="means[0]",
        ),
        "gain",
    )
