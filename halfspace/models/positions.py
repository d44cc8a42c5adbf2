"""Infer positions from action locations and types so that players without a listed position can be ranked."""

from pyspark.sql import DataFrame

from halfspace.frames import aggregate, with_column_exprs, project
from halfspace.functions import football as fb
from halfspace.models.classifier import clamp, fit_classifier, held_out
from halfspace.operators.calendar import with_season
from halfspace.operators.lineups import APPEARANCE_KEY
from halfspace.operators.seasons import PLAYER_SEASON
from halfspace.sources.scratch import materialize

POSITIONS = ("M", "D", "F", "G")

_DEPTH = clamp("player_coordinates_x", 0, 100)

# Per-action feature expressions. The model uses the mean of each feature per player and season.
_POSITION_FEATURES = {
    "depth": f"({_DEPTH} - 45) / 5",
    "wideness": f"({clamp('abs(player_coordinates_y - 50)', 0, 50)} - 20) / 5",
    "in_own_box": f"if({_DEPTH} < 17, 5, 0)",
    "in_final_third": f"if({_DEPTH} > 67, 5, 0)",
    "passing": f"if({fb.IS_PASS}, 5, -5)",
    "long_balls": "if(is_long_ball, 10, 0)",
    "crossing": f"if({fb.IS_CROSS}, 20, 0)",
    "carrying": f"if({fb.IS_CARRY}, 10, 0)",
    "dribbling": f"if({fb.IS_DRIBBLE}, 20, 0)",
    "defending": f"if({fb.IS_DEFENSIVE}, 10, 0)",
    "clearing": f"if({fb.IS_CLEARANCE}, 20, 0)",
    "goalkeeping": "if(event_category = 'goalkeeping', 20, 0)",
}


def infer_positions(
    identities: DataFrame, events: DataFrame, calendar: DataFrame, min_actions: int = 30
) -> DataFrame:
    """Return listed and predicted positions for player-seasons with at least ``min_actions`` actions with coordinates."""
    located_events = events.dropna(
        subset=["player_coordinates_x", "player_coordinates_y"]
    )
    exprs = {"mean_x": "player_coordinates_x", **_POSITION_FEATURES}
    match_totals = aggregate(
        located_events,
        APPEARANCE_KEY,
        actions="count(*)",
        **{name: f"sum({expr})" for name, expr in exprs.items()},
    )
    mean_exprs = {name: f"sum({name}) / sum(actions)" for name in exprs}
    season_features = aggregate(
        with_season(match_totals, calendar),
        PLAYER_SEASON,
        actions="sum(actions)",
        **mean_exprs,
    )
    players = materialize(
        with_column_exprs(
            identities.join(
                season_features.filter(f"actions >= {int(min_actions)}"), PLAYER_SEASON
            ),
            known_position=f"if(position IN {POSITIONS}, position, NULL)",
            held_out=held_out("player_id"),
        )
    )
    training = players.filter("known_position IS NOT NULL AND NOT held_out")
    model = fit_classifier(
        training,
        list(_POSITION_FEATURES),
        f"array_position(array{POSITIONS}, position) - 1",
        len(POSITIONS),
    )
    return project(
        model.with_chances(players),
        *PLAYER_SEASON,
        "actions",
        "mean_x",
        "known_position",
        "held_out",
        predicted_position=f"array{POSITIONS}[array_position(chances, array_max(chances)) - 1]",
    )
