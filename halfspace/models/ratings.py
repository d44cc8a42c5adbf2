"""Rate each team's attack and defence by expected goals, adjusted for opponent strength.

Within a season the ratings are the unique positive solution of

    attack  = (1 + xG for)     / (1 + the sum of its opponents' defence)
    defence = (1 + xG against) / (1 + the sum of its opponents' attack)

so attack times the opponent's defence is the predicted xG. Alternating updates converge, but the relative scale of
attack and defence ratings converges slowly. Their sums are equal at the solution, so every iteration rescales them
to have equal sums.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from halfspace.frames import aggregate, project
from halfspace.functions.numeric import exact_sum
from halfspace.functions.shipping import runs_on_executors
from halfspace.operators.measures import MEASURE_PLACES
from halfspace.operators.skew import broadcast_if_small, prepare_skew_join
from halfspace.operators.teams import TEAM_SEASON, filter_by_team
from halfspace.sources.scratch import materialize, materialize_iteration

# A season with more distinct pairings than this is too large for one task and is solved with distributed joins.
MAX_PAIRINGS_PER_TASK = 500_000

_MAX_SWEEPS = 2_000_000
_RATINGS_SCHEMA = (
    "season_id bigint, team_name string, matches bigint, attack double, defence double"
)


def _sweeps() -> Iterator[int]:
    yield from range(_MAX_SWEEPS)
    raise ArithmeticError(
        f"the ratings have not settled in {_MAX_SWEEPS} sweeps; allow a larger tolerance"
    )


@runs_on_executors
def _solve_season(pairings: pd.DataFrame, tolerance: float) -> pd.DataFrame:
    team_names = pd.Index(sorted(set(pairings["team_name"])))
    team_idx = team_names.get_indexer(pairings["team_name"])
    opponent_idx = team_names.get_indexer(pairings["opponent_name"])
    meetings = pairings["meetings"].to_numpy()
    smoothed_xg_for, smoothed_xg_against = (
        1 + np.bincount(team_idx, pairings[name]) for name in ("xg_for", "xg_against")
    )
    defence = np.ones(len(team_names))
    for _ in _sweeps():
        attack = smoothed_xg_for / (
            1 + np.bincount(team_idx, meetings * defence[opponent_idx])
        )
        new_defence = smoothed_xg_against / (
            1 + np.bincount(team_idx, meetings * attack[opponent_idx])
        )
        scale = np.sqrt(attack.sum() / new_defence.sum())
        max_change = np.abs(new_defence * scale / defence - 1).max()
        attack = attack / scale
        defence = new_defence * scale
        if max_change <= tolerance:
            break
    match_counts = np.bincount(team_idx, meetings).astype(np.int64)
    ratings = pd.DataFrame(
        {
            "team_name": team_names,
            "matches": match_counts,
            "attack": attack,
            "defence": defence,
        }
    )
    return ratings.assign(season_id=pairings["season_id"].iloc[0])


def _solve_in_tasks(pairings: DataFrame, tolerance: float) -> DataFrame:
    return pairings.groupBy("season_id").applyInPandas(
        lambda season: _solve_season(season, tolerance), _RATINGS_SCHEMA
    )


def _update_ratings(
    pairings: DataFrame,
    ratings: DataFrame,
    opponent_rating_col: str,
    xg_col: str,
    output_col: str,
) -> DataFrame:
    """Run half an iteration: compute each team's ``output_col`` rating from its opponents' ``opponent_rating_col``."""
    opponents = project(
        prepare_skew_join(ratings, *TEAM_SEASON),
        "season_id",
        opponent_name="team_name",
        theirs=opponent_rating_col,
    )
    return aggregate(
        pairings.join(opponents, ["season_id", "opponent_name"]),
        TEAM_SEASON,
        **{output_col: f"(1 + sum({xg_col})) / (1 + sum(meetings * theirs))"},
    )


def _solve_by_joins(pairings: DataFrame, tolerance: float) -> DataFrame:
    ratings = aggregate(pairings, TEAM_SEASON, matches="sum(meetings)", defence="1D")
    for _ in _sweeps():
        attacks = materialize(
            _update_ratings(pairings, ratings, "defence", "xg_for", "attack")
        )
        defences = _update_ratings(pairings, attacks, "attack", "xg_against", "updated")
        unscaled = materialize_iteration(
            ratings.drop("attack")
            .join(attacks, TEAM_SEASON)
            .join(defences, TEAM_SEASON)
        )
        scales = prepare_skew_join(
            aggregate(
                unscaled, ["season_id"], balance="sqrt(sum(attack) / sum(updated))"
            ),
            "season_id",
        )
        ratings = project(
            unscaled.join(scales, "season_id"),
            *TEAM_SEASON,
            "matches",
            attack="attack / balance",
            defence="updated * balance",
            change="abs(updated * balance / defence - 1)",
        )
        if ratings.where(f"change > {tolerance}").isEmpty():
            break
    return ratings.drop("change")


def rate_teams(
    team_matches: DataFrame,
    tolerance: float = 1e-12,
    max_pairings_per_task: int = MAX_PAIRINGS_PER_TASK,
) -> DataFrame:
    """Compute ``attack`` and ``defence`` ratings per team and season from matches with a non-null opponent.

    A lower defence rating is better. Iteration stops when the largest relative change is at most ``tolerance``.
    """
    pairings = materialize(
        aggregate(
            filter_by_team(team_matches).where("opponent_name IS NOT NULL"),
            [*TEAM_SEASON, "opponent_name"],
            meetings="count(*)",
            **{
                name: exact_sum(f"greatest({name}, 0D)", MEASURE_PLACES)
                for name in ("xg_for", "xg_against")
            },
        )
    )
    large_seasons = (
        pairings.groupBy("season_id")
        .count()
        .where(col("count") > max_pairings_per_task)
    )
    large_season_count = large_seasons.count()
    if not large_season_count:
        return _solve_in_tasks(pairings, tolerance)
    large_seasons = broadcast_if_small(large_seasons, large_season_count)
    small_season_ratings = _solve_in_tasks(
        pairings.join(large_seasons, "season_id", "anti"), tolerance
    )
    return small_season_ratings.unionByName(
        _solve_by_joins(
            materialize(pairings.join(large_seasons, "season_id", "semi")), tolerance
        )
    )
