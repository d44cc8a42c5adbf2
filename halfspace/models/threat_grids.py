"""Fit an expected-threat (xT) grid per season: the probability that possession in each cell leads to a goal."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from halfspace.frames import aggregate, project, union_all
from halfspace.functions.football import IS_ATTEMPT, IS_COMPLETED_MOVE, IS_GOAL, IS_MOVE
from halfspace.functions.pitch import STANDARD_PITCH, Pitch
from halfspace.functions.shipping import runs_on_executors
from halfspace.operators.calendar import with_season

_GRID_SCHEMA = "season_id bigint, zone_x int, zone_y int, moves bigint, shots bigint, goals bigint, xt double"


def _solve_scoring_probabilities(
    transitions: np.ndarray, action_counts: np.ndarray, goals: np.ndarray
) -> np.ndarray:
    """Return the minimal non-negative solution of ``action_counts * xt = goals + transitions @ xt``.

    Cells from which no sequence of moves leads to a goal get an xT of 0. Excluding them makes the solution unique.
    """
    can_score = goals > 0
    for _ in goals:
        can_score |= transitions[:, can_score].any(axis=1)
    xt = np.zeros(len(goals))
    xt[can_score] = np.linalg.solve(
        np.diag(action_counts[can_score]) - transitions[np.ix_(can_score, can_score)],
        goals[can_score],
    )
    return xt.clip(0, 1)


@runs_on_executors
def _season_grid(tallies: pd.DataFrame, zones_x: int, zones_y: int) -> pd.DataFrame:
    cells = np.arange(zones_x * zones_y)
    grid = (
        tallies.groupby("origin")[["moves", "shots", "goals"]]
        .sum()
        .reindex(cells, fill_value=0)
    )
    completed = tallies.dropna(subset=["origin", "destination"])
    transitions = np.zeros((len(cells), len(cells)))
    transitions[
        completed["origin"].astype(int), completed["destination"].astype(int)
    ] = completed["moves"]
    xt = _solve_scoring_probabilities(
        transitions,
        (grid["moves"] + grid["shots"]).to_numpy(),
        grid["goals"].to_numpy(),
    )
    return grid.assign(
        season_id=tallies["season_id"].iloc[0],
        zone_x=cells % zones_x,
        zone_y=cells // zones_x,
        xt=xt,
    )


def fit_threat_grids(
    events: DataFrame,
    raw_shots: DataFrame,
    calendar: DataFrame,
    pitch: Pitch = STANDARD_PITCH,
) -> DataFrame:
    """Return one row per season and cell with its move, shot and goal counts and fitted threat ``xt``.

    A cell's xT is its goals plus the destination xT of its completed moves, divided by its total moves and shots.
    Transitions are pre-aggregated in Spark, so a season has at most one row per pair of cells regardless of its size.
    """

    def build_cell_expr(x: str, y: str) -> str:
        return pitch.cell(pitch.zone_x(x), pitch.zone_y(y))

    moves = project(
        events.where(IS_MOVE),
        "match_id",
        origin=build_cell_expr("player_coordinates_x", "player_coordinates_y"),
        destination=f"if({IS_COMPLETED_MOVE}, {build_cell_expr('pass_end_coordinates_x', 'pass_end_coordinates_y')}, NULL)",
        is_shot="false",
    )
    shots = project(
        raw_shots.where(IS_ATTEMPT),
        "match_id",
        origin=build_cell_expr("100 - player_coordinates_x", "player_coordinates_y"),
        is_shot="true",
        is_goal=IS_GOAL,
    )
    all_seasons = project(calendar, "season_id")
    tallies = aggregate(
        union_all(
            [with_season(moves, calendar), with_season(shots, calendar), all_seasons]
        ),
        ["season_id", "origin", "destination"],
        moves="count_if(NOT is_shot)",
        shots="count_if(is_shot)",
        goals="count_if(is_goal)",
    )
    grid_shape = (pitch.zones_x, pitch.zones_y)
    return tallies.groupBy("season_id").applyInPandas(
        lambda season: _season_grid(season, *grid_shape), _GRID_SCHEMA
    )
