"""Test expected points, xT grids, team ratings and nearest neighbours against naive reference implementations."""

from functools import reduce

import numpy as np
import pyarrow as pa
import pytest

from halfspace import schemas
from halfspace.models.expected_points import expected_points
from halfspace.models.ratings import rate_teams
from halfspace.models.similarity import (
    APPROXIMATE_REACH,
    PROFILE_METRICS,
    nearest_players,
)
from halfspace.models.threat_grids import fit_threat_grids
from halfspace.queries import models
from halfspace.queries.statements import load_statement
from tests.comparing import run_sql
from tests.rows import make_action, make_df, make_calendar_row, make_shot, values


def convolved_outcomes(home_xg, away_xg):
    shot_pmfs = [[1 - p, p] for p in np.clip(home_xg, 0, 1)] + [
        [p, 1 - p] for p in np.clip(away_xg, 0, 1)
    ]
    goal_diff_pmf = reduce(np.convolve, shot_pmfs, np.ones(1))
    return (
        goal_diff_pmf[len(away_xg) + 1 :].sum(),
        goal_diff_pmf[len(away_xg)],
        goal_diff_pmf[: len(away_xg)].sum(),
    )


def test_outcome_probabilities_match_convolution_across_shot_counts(spark):
    rng = np.random.default_rng(3)
    matches = [
        ([0, 0], [0]),
        ([0.5], []),
        ([1.5, 1], [1, -2]),
        ([0.5] * 7, [0.5] * 7),
        ([1] * 500, [1] * 499 + [0.5]),
        ([0.1] * 3000, []),
        ([0.001] * 3000, [0.9]),
        (rng.random(4000) / 4, rng.random(4100) / 4),
        *((rng.random(n) ** 3, rng.random(60 - n) ** 3) for n in range(0, 60, 7)),
    ]
    rows = [
        (n, side == 0, float(xg))
        for n, sides in enumerate(matches)
        for side in (0, 1)
        for xg in sides[side]
    ]
    points = expected_points(
        make_df(spark, "match_id int, is_home boolean, xg double", rows)
    )
    actual = [
        row[1:] for row in values(points, "match_id", "p_home", "p_draw", "p_away")
    ]
    np.testing.assert_allclose(
        actual, [convolved_outcomes(*sides) for sides in matches], rtol=0, atol=1e-12
    )
    assert actual[:3] == [(0, 1, 0), (0.5, 0.5, 0), (1, 0, 0)]


def test_expected_points_equal_reference_for_every_match(spark, export):
    shots = (
        run_sql(load_statement("silver_shots"), export)
        .to_pandas()
        .dropna(subset="is_home")
        .astype({"is_home": bool})
    )
    expected = []
    for match_id, match_shots in shots.groupby("match_id"):
        home_xg = match_shots.xg[match_shots.is_home]
        away_xg = match_shots.xg[~match_shots.is_home]
        win, draw, loss = convolved_outcomes(home_xg, away_xg)
        expected.append(
            (
                match_id,
                len(home_xg),
                len(away_xg),
                win,
                draw,
                loss,
                3 * win + draw,
                3 * loss + draw,
            )
        )
    np.testing.assert_allclose(
        sorted(models.match_expected_points(spark, export).collect()),
        expected,
        rtol=0,
        atol=1e-12,
    )


def test_xt_is_zero_for_move_cycles_without_goals(spark):
    corner = (0, 0)
    wing = (0, 99)
    centre = (50, 50)
    box = (90, 50)
    events = [
        *(
            make_action(origin=start, destination=end)
            for start, end in ((corner, wing), (wing, corner), (centre, box))
        ),
        make_action(origin=centre, destination=box, outcome=False),
        make_action(origin=(None, 50), destination=box),
    ]
    shots = [make_shot("goal"), make_shot("miss"), make_shot("goal", goal_type="own")]
    calendar = make_df(
        spark,
        schemas.CALENDAR,
        [make_calendar_row(), make_calendar_row(2, season_id=2)],
    )
    grids = fit_threat_grids(
        make_df(spark, schemas.EVENTS, events),
        make_df(spark, schemas.SHOTS, shots),
        calendar,
    )
    cells = values(grids, "season_id", "zone_x", "zone_y", "xt")
    assert len(cells) == 2 * 96
    assert [cell for cell in cells if cell[-1]] == [(1, 6, 4, 0.25), (1, 10, 4, 0.5)]


def test_season_xt_grids_match_fixed_point_iteration(spark, export):
    calendar_join = f"JOIN ({load_statement('current_calendar')}) USING (match_id)"
    moves = f"""SELECT season_id, xt_zona_x_origen * 8 + xt_zona_y_origen AS cell,
            ifnull(if(won OR type = 'ball-carry', xt_zona_x_destino * 8 + xt_zona_y_destino, NULL), 96) AS arrival
        FROM ({load_statement("valued_events")}) {calendar_join}
        WHERE cell IS NOT NULL AND (event_category = 'passes' OR type = 'ball-carry')"""
    shots = f"""SELECT season_id, 100 - player_coordinates_x AS x, player_coordinates_y AS y, shot_type
        FROM raw_shots {calendar_join} WHERE id IS NOT NULL AND goal_type IS DISTINCT FROM 'own' AND x + y IS NOT NULL"""
    moves = run_sql(moves, export).to_pandas()
    shots = run_sql(shots, export).to_pandas()
    shots["cell"] = (shots.x / 100 * 12).clip(0, 11).astype(int) * 8 + (
        shots.y / 100 * 8
    ).clip(0, 7).astype(int)
    grids = (
        models.fit_season_xt_grids(spark, export)
        .toPandas()
        .sort_values(["zone_x", "zone_y"])
    )
    for season_id, grid in grids.groupby("season_id"):
        season_moves, season_shots = (
            moves[moves.season_id == season_id],
            shots[shots.season_id == season_id],
        )
        counts = [
            np.bincount(df.cell, minlength=96)
            for df in (
                season_moves,
                season_shots,
                season_shots[season_shots.shot_type == "goal"],
            )
        ]
        xt = np.zeros(97)
        action_counts = np.maximum(counts[0] + counts[1], 1)
        for _ in range(1000):
            xt[:96] = (
                counts[2] + np.bincount(season_moves.cell, xt[season_moves.arrival], 96)
            ) / action_counts
        np.testing.assert_allclose(
            grid[["moves", "shots", "goals", "xt"]].T, [*counts, xt[:96]], atol=1e-10
        )


def assert_ratings_solve_their_equations(ratings, team_matches, tolerance):
    ratings = ratings.toPandas().set_index(["season_id", "team_name"]).sort_index()
    with_opponent_ratings = team_matches.join(
        ratings, on=["season_id", "opponent_name"]
    ).assign(matches=1)
    totals = with_opponent_ratings.groupby(["season_id", "team_name"]).sum(
        numeric_only=True
    )
    assert ratings.matches.equals(totals.matches)
    np.testing.assert_allclose(
        ratings.attack, (1 + totals.xg_for) / (1 + totals.defence), rtol=tolerance
    )
    np.testing.assert_allclose(
        ratings.defence, (1 + totals.xg_against) / (1 + totals.attack), rtol=tolerance
    )


def test_ratings_satisfy_fixed_point_equations(spark, export):
    sql = f"""SELECT season_id, team_name, opponent_name, greatest(xg_for, 0) xg_for, greatest(xg_against, 0) xg_against
        FROM ({load_statement("gold_team_match")}) WHERE team_name IS NOT NULL AND opponent_name IS NOT NULL"""
    ratings = models.opponent_adjusted_ratings(spark, export)
    assert_ratings_solve_their_equations(
        ratings, run_sql(sql, export).to_pandas(), 1e-11
    )


def test_ratings_fall_back_to_joins_when_season_exceeds_task_limit(spark):
    matches = [
        (1, "A", "B", 2.0, 0.5),
        (1, "B", "C", 1.0, 1.5),
        (1, "C", "A", 0.0, 1.25),
        (2, "A", "B", 1.0, 3.0),
    ]
    rows = matches + [
        (season, away, home, away_xg, home_xg)
        for season, home, away, home_xg, away_xg in matches
    ]
    team_matches = make_df(
        spark,
        "season_id long, team_name string, opponent_name string, xg_for double, xg_against double",
        rows,
    )
    ratings = rate_teams(team_matches, tolerance=1e-5, max_pairings_per_task=2)
    assert_ratings_solve_their_equations(ratings, team_matches.toPandas(), 1e-4)


def brute_force_distances(players):
    """Map each row's key to sorted (distance, player_id, season_id) tuples for all other players in its position."""
    scaled_features = (players[list(PROFILE_METRICS)].to_numpy(float) * 10).round()
    neighbours = {}
    for index, row in enumerate(players.itertuples()):
        is_candidate = (
            (players.position == row.position) & (players.player_id != row.player_id)
        ).to_numpy()
        distances = (
            np.sqrt(
                ((scaled_features[is_candidate] - scaled_features[index]) ** 2).sum(
                    axis=1
                )
            )
            / 10
        )
        ranked = sorted(
            zip(
                distances,
                players.player_id[is_candidate],
                players.season_id[is_candidate],
                strict=True,
            )
        )
        neighbours[row.season_id, row.player_id, row.position] = ranked
    return neighbours


def test_neighbours_are_exact_when_cohort_spans_many_cells(spark):
    rng = np.random.default_rng(4)
    uniform = [
        (n % 3, n // 2, "M", *rng.integers(0, 1001, len(PROFILE_METRICS)) / 10)
        for n in range(200)
    ]
    tied = [
        (1, n, "M", *rng.integers(0, 2, len(PROFILE_METRICS)) * 100.0)
        for n in range(200, 280)
    ]
    duplicates = [
        (season, n, "M", *[50.0] * len(PROFILE_METRICS))
        for n in range(300, 320)
        for season in range(7)
    ]
    small_cohorts = [
        (1, n, position, *[float(n)] * len(PROFILE_METRICS))
        for n, position in enumerate("DDF")
    ]
    schema = "season_id long, player_id long, position string, " + ", ".join(
        f"{name} double" for name in PROFILE_METRICS
    )
    players = make_df(spark, schema, [*uniform, *tied, *duplicates, *small_cohorts])
    actual = nearest_players(players, ["position"], cell_rows=60)
    assert sorted(map(tuple, actual.collect())) == sorted(
        (*key, rank, season_id, player_id, distance)
        for key, ranked in brute_force_distances(players.toPandas()).items()
        for rank, (distance, player_id, season_id) in enumerate(ranked[:5], start=1)
    )


@pytest.mark.parametrize("search", ["whole query", "small cells"])
def test_approx_neighbours_have_exact_distances_and_high_recall(spark, export, search):
    players = run_sql(load_statement("global_position_percentiles"), export)
    if search == "whole query":
        actual = models.approx_similar_players(spark, export).collect()
    else:
        actual = nearest_players(
            spark.createDataFrame(players), ["position"], 5, APPROXIMATE_REACH, 60
        ).collect()
    exact = brute_force_distances(players.to_pandas())
    assert len(actual) == sum(len(ranked[:5]) for ranked in exact.values())
    assert all(
        (row.distance, row.similar_player_id, row.similar_season_id) in exact[row[:3]]
        for row in actual
    )
    assert (
        np.mean([row.distance <= exact[row[:3]][:5][-1][0] for row in actual]) >= 0.95
    )


@pytest.mark.parametrize(
    ("reach", "least_hits", "most_pairs"),
    [(APPROXIMATE_REACH, 0.95, 0.06), (1, 1, 0.4)],
)
def test_neighbour_search_prunes_most_pairs_in_large_uniform_cohort(
    spark, reach, least_hits, most_pairs
):
    num_players, sample_size = 40_000, 300
    scaled_features = np.random.default_rng(5).integers(
        0, 1001, (num_players, len(PROFILE_METRICS))
    )
    keys = {
        "season_id": [1] * num_players,
        "player_id": range(num_players),
        "position": ["M"] * num_players,
    }
    players = spark.createDataFrame(
        pa.table(keys | dict(zip(PROFILE_METRICS, scaled_features.T / 10, strict=True)))
    )
    pair_count = spark.sparkContext.accumulator(0)
    actual = (
        nearest_players(players, ["position"], reach=reach, pairs_compared=pair_count)
        .toArrow()
        .to_pandas()
    )
    kth_distances = np.array(
        [
            np.sqrt(np.partition(((scaled_features - query) ** 2).sum(axis=1), 5)[5])
            / 10
            for query in scaled_features[:sample_size]
        ]
    )
    sample = actual[actual.player_id < sample_size]
    assert len(actual) == 5 * num_players
    assert np.mean(sample.distance <= kth_distances[sample.player_id]) >= least_hits
    assert pair_count.value < most_pairs * num_players**2
