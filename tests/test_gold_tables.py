"""Test the match, season, percentile and profile tables and their audits against hand-calculated results."""

import pytest

from halfspace import schemas
from halfspace.frames import with_column_exprs
from halfspace.operators.actions import value_events
from halfspace.operators.audits import (
    audit_player_match,
    audit_results,
    reconcile_layers,
)
from halfspace.operators.lineups import clean_lineups, with_teams
from halfspace.operators.matches import player_match, team_match
from halfspace.operators.percentiles import (
    Metric,
    filter_eligible_players,
    with_percentiles,
)
from halfspace.operators.profiles import finishing_profiles, player_identity
from halfspace.operators.reports import multi_position_players, picked_teams
from halfspace.operators.seasons import club_season, player_season
from halfspace.operators.shots import clean_shots
from halfspace.operators.teams import team_match_log
from tests.rows import (
    make_action,
    make_df,
    make_calendar_row,
    make_lineup_row,
    make_shot,
    values,
)

SHOTS = [
    make_shot("goal", 0.3, xgot=0.8),
    make_shot("miss", 0.1),
    make_shot("block", 0.2),
    make_shot("goal", id=2, goal_type="own"),
]


def calendar(spark):
    return make_df(
        spark, schemas.CALENDAR, [make_calendar_row(n, round=n) for n in (1, 2, 3)]
    )


def lineups(spark, players):
    return clean_lineups(make_df(spark, schemas.LINEUPS, players), calendar(spark))


def player_matches(spark, players, events=(), shots=()):
    valued_events = value_events(make_df(spark, schemas.EVENTS, list(events)))
    return player_match(
        lineups(spark, players),
        valued_events,
        clean_shots(make_df(spark, schemas.SHOTS, list(shots))),
    )


def test_player_match_avoids_join_fanout_and_excludes_players_not_in_lineup(spark):
    passes = [make_action(outcome=False, destination=(x, 50)) for x in (58.7, 58.8)]
    df = player_matches(
        spark,
        [make_lineup_row(1), make_lineup_row(2)],
        [*passes, make_action(player_id=3)],
        SHOTS,
    )
    columns = (
        "passes_total",
        "progressive_passes",
        "shots_total",
        "goals_total",
        "xg_total",
        "xgot_total",
        "sav_total",
    )
    assert values(df, "player_id", *columns) == [
        (1, 2, 1, 3, 1, 0.6, 0.8, 0.4),
        (2, 0, 0, 0, 0, 0, 0, 0),
    ]


def test_sav_per_shot_counts_blocked_shots_only_in_season_table(spark):
    season = player_season(
        player_matches(spark, [make_lineup_row()], shots=SHOTS)
    ).filter("position = 'M'")
    identities = player_identity(lineups(spark, [make_lineup_row()]))
    profiles = finishing_profiles(
        identities, clean_shots(make_df(spark, schemas.SHOTS, SHOTS)), calendar(spark)
    )
    assert values(season, "sav_per_shot") == [0.1333]
    assert values(profiles, "sav_per_shot") == [0.2]


def test_extreme_xg_values_are_summed_without_overflow(spark):
    shots = [
        make_shot(xg=1e18),
        make_shot(xg=3e18, xgot=-1e300),
        make_shot(xg=0.1, player_id=2),
        make_shot(xg=0.2, player_id=2),
    ]
    players = [make_lineup_row(1), make_lineup_row(2)]
    cleaned_shots = clean_shots(make_df(spark, schemas.SHOTS, shots))
    seasons = player_season(player_matches(spark, players, shots=shots)).filter(
        "position = 'M'"
    )
    profiles = finishing_profiles(
        player_identity(lineups(spark, players)), cleaned_shots, calendar(spark)
    )
    for df in (seasons, profiles):
        assert values(df, "xg_total", "sav_total") == [
            (0.3, -0.3),
            pytest.approx((4e18, -1e300)),
        ]


def test_team_match_is_symmetric_and_defaults_to_draw_without_opponent(spark):
    players = [
        make_lineup_row(1),
        make_lineup_row(2, team_side="away"),
        make_lineup_row(1, match_id=2, round=2),
    ]
    passes = [make_action()] * 3 + [make_action(player_id=2)] * 2
    goals = [
        make_shot("goal"),
        make_shot("goal"),
        make_shot("goal", player_id=2),
        make_shot("goal", match_id=2),
    ]
    team_matches = team_match(player_matches(spark, players, passes, goals))
    assert values(
        team_matches,
        "match_id",
        "team_name",
        "opponent_name",
        "match_result",
        "possession_proxy_pct",
    ) == [
        (1, "Blues", "Reds", "L", 40),
        (1, "Reds", "Blues", "W", 60),
        (2, "Reds", None, "D", None),
    ]
    assert values(
        team_match_log(team_matches, "Reds"), "match_no", "score", "shots_goals"
    ) == [
        (1, "2 - 1", "2 (2)"),
        (2, None, "1 (1)"),
    ]


def test_player_season_has_row_per_position_and_total_with_latest_team(spark):
    df = player_matches(
        spark,
        [
            make_lineup_row(),
            make_lineup_row(
                match_id=2,
                round=2,
                player_position="F",
                minutes_played=60,
                player_name="Renamed",
            ),
            make_lineup_row(
                match_id=3,
                round=3,
                is_starter=False,
                minutes_played=0,
                player_name=None,
                team_side="away",
            ),
        ],
    )
    columns = (
        "player_name",
        "team_name",
        "total_minutes",
        "matches_played",
        "matches_started",
        "avg_minutes_per_match",
    )
    assert values(
        player_season(df), "position", *columns, "sub_appearances", "pass_accuracy_pct"
    ) == [
        ("F", "Renamed", "Reds", 60, 1, 1, 60, 0, None),
        ("M", "Player 1", "Blues", 90, 2, 1, 45, 0, None),
        ("TOTAL", "Renamed", "Blues", 150, 3, 2, 50, 0, None),
    ]
    assert values(club_season(df), "team_name", "position", "xt_p90") == [
        ("Blues", "M", None),
        ("Reds", "F", 0),
        ("Reds", "M", 0),
    ]


def test_primary_position_is_most_frequent_with_alphabetical_tiebreak(spark):
    players = [
        make_lineup_row(),
        make_lineup_row(match_id=2, player_position="D"),
        make_lineup_row(2, player_position=None, minutes_played=None),
    ]
    assert values(
        player_identity(lineups(spark, players)), "position", "total_minutes"
    ) == [("D", 180), ("Unknown", 0)]


def test_percentiles_rank_ties_equally_and_nulls_highest_and_apply_metric_filter(spark):
    rows = [
        ("M", 70, -0.1),
        ("M", 80, 0.2),
        ("M", 80, None),
        ("M", 90, None),
        ("M", None, None),
        (None, 50, 0.3),
    ]
    metrics = {
        "passing": Metric("accuracy"),
        "shooting": Metric("quality", among="quality IS NOT NULL"),
    }
    ranked = with_percentiles(
        make_df(spark, "position string, accuracy int, quality double", rows),
        ["position"],
        metrics,
    )
    assert values(ranked, "position", "passing", "shooting", "cohort_size") == [
        ("M", 0, 0, 5),
        ("M", 25, 100, 5),
        ("M", 25, None, 5),
        ("M", 75, None, 5),
        ("M", 100, None, 5),
        (None, 0, 0, 1),
    ]


def test_scouting_eligibility_requires_outfield_position_and_180_minutes(spark):
    rows = [
        ("M", 180),
        ("F", 179),
        ("G", 900),
        ("TOTAL", 900),
        ("N/A", 900),
        (None, 900),
        ("D", None),
    ]
    assert values(
        filter_eligible_players(
            make_df(spark, "position string, total_minutes int", rows)
        ),
        "position",
    ) == [
        "M",
        "N/A",
    ]


def test_team_filter_matches_case_insensitive_literal_substrings(spark):
    df = make_df(
        spark,
        "team_name string, round int",
        [("ROVERS '09", 3), ("Rovers '09", 4), ("Town", 3), (None, 3)],
    )
    assert values(picked_teams(df, 3, ["vers '0", "T%"]), "team_name") == ["ROVERS '09"]


def test_multi_position_report_groups_players_with_same_name(spark):
    rows = [
        (1, "Reds", "Kim", position) for position in ("M", "TOTAL", "M", "TOTAL", None)
    ] + [(1, "Reds", "Lee", "M")]
    totals = make_df(
        spark,
        "season_id int, team_name string, player_name string, position string",
        rows,
    )
    assert values(
        multi_position_players(totals), "total_records", "positions_logged"
    ) == [(5, "M, M, TOTAL, TOTAL")]


def test_audits_detect_injected_data_errors(spark):
    players = [make_lineup_row(1), make_lineup_row(1), make_lineup_row(2, match_id=2)]
    corrupted = with_column_exprs(
        player_matches(spark, players).filter("match_id = 1"),
        xt_total="NULL",
        passes_completed="1",
    )
    bronze = with_teams(make_df(spark, schemas.LINEUPS, players), calendar(spark))
    reconciliation = reconcile_layers(bronze, lineups(spark, players), corrupted)
    assert values(
        reconciliation, "minutes_bronze", "minutes_silver", "minutes_gold"
    ) == [(270, 180, 90)]
    assert values(
        reconciliation, "minutes_match OR matches_match OR bronze_minutes_match"
    ) == [False]
    assert values(
        audit_player_match(corrupted), "null_xt", "null_xg", "impossible_passes"
    ) == [(1, 0, 1)]


def test_own_goal_causes_result_mismatch_between_gold_and_feed(spark):
    team_matches = team_match(
        player_matches(
            spark,
            [make_lineup_row(1), make_lineup_row(2, team_side="away")],
            shots=SHOTS,
        )
    )
    audited = audit_results(team_matches, make_df(spark, schemas.SHOTS, SHOTS))
    assert values(
        audited, "gold_result", "feed_home_goals", "feed_away_goals", "result_differs"
    ) == [("W", 1, 1, True)]
