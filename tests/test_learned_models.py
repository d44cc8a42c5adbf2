"""Test that the trained models outperform simple baselines on held-out data."""

import numpy as np
import pytest

from halfspace import schemas
from halfspace.models.chances import expected_goals
from halfspace.models.results import predict_results
from halfspace.models.roles import STYLE_RATES, cluster_roles
from halfspace.operators.shots import clean_shots
from halfspace.queries import models
from halfspace.queries.statements import load_statement
from tests.comparing import assert_same_rows, run_sql
from tests.rows import make_df, make_shot, values


def log_loss(y_prob, y_true):
    return -np.log(np.where(y_true, y_prob, 1 - y_prob)).mean()


def assert_beats_binned_baseline(predictions, probability_col, label_col, bins):
    assert predictions[probability_col].between(0, 1, inclusive="neither").all()
    bin_rates = (
        predictions[~predictions.held_out]
        .groupby(bins)[label_col]
        .agg(lambda labels: (labels.sum() + 1) / (len(labels) + 2))
    )
    test = predictions[predictions.held_out]
    baseline = bins[predictions.held_out].map(bin_rates).fillna(0.5)
    assert log_loss(test[probability_col], test[label_col]) < log_loss(
        baseline, test[label_col]
    )


def test_expected_goals_beats_binned_distance_baseline(spark, export):
    scored = models.learn_expected_goals(spark, export).toArrow()
    sql = f"""SELECT shot_id, match_id, player_id, situation, body_part, x_m, y_m,
            shot_type IS NOT DISTINCT FROM 'goal' AS is_goal, match_id % 5 = 0 AS held_out
        FROM ({load_statement("silver_shots")}) WHERE x_m + y_m IS NOT NULL"""
    assert_same_rows(scored.drop_columns("model_xg"), run_sql(sql, export))
    shots = scored.to_pandas()
    assert_beats_binned_baseline(shots, "model_xg", "is_goal", shots.x_m // 5)


def test_pass_completion_beats_binned_length_baseline(spark, export):
    scored = models.learn_pass_completion(spark, export).toArrow()
    sql = f"""SELECT match_id, player_id, event_action_type, is_long_ball, COLUMNS('_coordinates_'), distance_m,
            won AS completed, match_id % 5 = 0 AS held_out
        FROM ({load_statement("valued_events")}) WHERE event_category = 'passes' AND distance_m IS NOT NULL"""
    assert_same_rows(scored.drop_columns("p_complete"), run_sql(sql, export))
    passes = scored.to_pandas()
    assert_beats_binned_baseline(
        passes, "p_complete", "completed", passes.distance_m // 10
    )


def test_held_out_rows_are_excluded_from_training(spark):
    held_out_df = make_df(
        spark, schemas.SHOTS, [make_shot("goal", match_id=5, situation="unseen")] * 50
    )
    assert values(
        expected_goals(clean_shots(held_out_df)), "model_xg"
    ) == pytest.approx([0.5] * 50)


def test_expected_goals_learns_rare_situations_at_high_cardinality(spark):
    common = [
        make_shot("goal" if n < 40 else "miss", situation=f"usual {category}")
        for category in range(40)
        for n in range(100)
    ]
    rare = [make_shot("goal", situation="always")] * 90 + [
        make_shot("miss", situation="never")
    ] * 90
    held_out = [
        make_shot("goal", match_id=5, situation=situation)
        for situation in ("never", "unseen")
    ] * 500
    scored_df = expected_goals(
        clean_shots(make_df(spark, schemas.SHOTS, common + rare + held_out))
    )
    xg_by_situation = dict(values(scored_df, "situation", "model_xg"))
    assert xg_by_situation["always"] > 0.95 and xg_by_situation["never"] < 0.05
    assert xg_by_situation["unseen"] == pytest.approx(0.4, abs=0.02)


def test_xg_edge_is_computed_from_prior_rounds_for_every_match(spark, export):
    sql = f"""WITH sides AS ({load_statement("gold_team_match")})
        SELECT match_id, season_id, round, match_result, match_id % 5 = 0 AS held_out, (
            SELECT ifnull(avg(xg_diff) FILTER (team_name = home.team_name), 0)
                - ifnull(avg(xg_diff) FILTER (team_name = home.opponent_name), 0)
            FROM sides WHERE season_id = home.season_id AND round < home.round
        ) AS xg_edge
        FROM sides home WHERE team_side = 'home' AND team_name IS NOT NULL AND opponent_name IS NOT NULL"""
    predictions_df = models.predict_match_results(spark, export).drop(
        "p_home", "p_draw", "p_away"
    )
    assert_same_rows(predictions_df, run_sql(sql, export), inexact=["xg_edge"])


def test_result_probabilities_beat_class_prior_baseline(spark, data_dir):
    label_by_column = {"p_home": "W", "p_draw": "D", "p_away": "L"}
    matches = models.predict_match_results(spark, str(data_dir / "sf0.1")).toPandas()
    train = matches[~matches.held_out]
    test = matches[matches.held_out]
    np.testing.assert_allclose(matches[list(label_by_column)].sum(axis=1), 1)
    true_class_probs = sum(
        test[column] * (test.match_result == label)
        for column, label in label_by_column.items()
    )
    baseline = test.match_result.map(
        (train.match_result.value_counts() + 1) / (len(train) + 3)
    )
    assert -np.log(true_class_probs).mean() < -np.log(baseline).mean()
    assert test.p_home.corr(test.xg_edge) > 0.5


def test_predicts_match_when_home_and_away_rounds_differ(spark):
    schema = """season_id long, match_id long, round int, team_side string, team_name string, opponent_name string,
        match_result string, xg_diff double"""
    team_match_rows = [
        (1, 1, 1, "home", "Reds", "Blues", "W", 1.0),
        (1, 1, 1, "away", "Blues", "Reds", "L", -1.0),
        (1, 2, 2, "home", "Reds", "Blues", "D", 0.5),
        (1, 2, 9, "away", "Blues", "Reds", "D", -0.5),
    ]
    assert values(
        predict_results(make_df(spark, schema, team_match_rows)), "match_id", "xg_edge"
    ) == [(1, 0), (2, 2)]


def test_inferred_positions_match_or_beat_binned_mean_x_baseline(spark, export):
    sql = f"""SELECT season_id, player_id, count() AS actions, avg(player_coordinates_x) AS mean_x,
            if(position IN ('G', 'D', 'M', 'F'), position, NULL) AS known_position, player_id % 5 = 0 AS held_out
        FROM raw_events JOIN ({load_statement("current_calendar")}) USING (match_id)
        JOIN ({load_statement("player_identity")}) USING (season_id, player_id)
        WHERE player_coordinates_x + player_coordinates_y IS NOT NULL GROUP BY ALL HAVING actions >= 30"""
    inferred = models.infer_missing_positions(spark, export).toArrow()
    assert_same_rows(
        inferred.drop_columns("predicted_position"),
        run_sql(sql, export),
        inexact=["mean_x"],
    )

    players = inferred.to_pandas().assign(band=lambda df: df.mean_x // 10)
    assert players.predicted_position.isin(list("GDMF")).all()
    labeled = players.dropna(subset="known_position")
    train = labeled[~labeled.held_out]
    test = labeled[labeled.held_out]
    baseline = test.band.map(
        train.groupby("band").known_position.agg(lambda labels: labels.mode()[0])
    ).fillna("M")
    assert (test.predicted_position == test.known_position).mean() >= (
        baseline == test.known_position
    ).mean()


def test_role_clusters_converge_with_lower_inertia_than_xt_bins(spark, export):
    clustered = models.cluster_player_roles(spark, export).toArrow()
    expected = run_sql(load_statement("gold_scouting_percentiles"), export).select(
        clustered.column_names[:-2]
    )
    assert_same_rows(clustered.drop_columns(["role_id", "distance"]), expected)

    players = clustered.to_pandas()
    rates = players[list(STYLE_RATES)]
    z_scores = (rates - rates.mean()) / rates.std(ddof=0)
    centroids = z_scores.groupby(players.role_id).mean()
    assert list(centroids.index) == list(range(6))
    distances = np.linalg.norm(
        z_scores.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    np.testing.assert_allclose(
        players.distance, distances[players.index, players.role_id], atol=1e-9
    )
    assert (distances.argmin(axis=1) == players.role_id).mean() >= 0.98
    xt_bins = (players.xt_p90.rank(method="first") - 1) * 6 // len(players)
    assert (players.distance**2).sum() < (
        (z_scores - z_scores.groupby(xt_bins).transform("mean")) ** 2
    ).sum(axis=1).sum()


@pytest.mark.parametrize("count", [0, 2])
def test_cluster_roles_handles_empty_input_and_identical_features(spark, count):
    schema = "season_id long, player_id long, position string, " + ", ".join(
        f"{name} double" for name in STYLE_RATES
    )
    players = make_df(
        spark, schema, [(1, n, "M", *[0.1] * len(STYLE_RATES)) for n in range(count)]
    )
    assert values(cluster_roles(players), "role_id", "distance") == [(0, 0)] * count
