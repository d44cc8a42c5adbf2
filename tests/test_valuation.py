import pytest

from halfspace import schemas
from halfspace.frames import with_column_exprs
from halfspace.functions.pitch import Pitch
from halfspace.functions.threat import ActionWeights
from halfspace.operators.actions import (
    ACTION_COLUMNS,
    ZONES,
    refine_actions,
    value_events,
    with_adjusted_value,
)
from halfspace.operators.calendar import current_calendar
from halfspace.operators.lineups import clean_lineups
from halfspace.operators.shots import clean_shots
from tests.rows import (
    make_action,
    make_df,
    make_calendar_row,
    make_lineup_row,
    make_shot,
    values,
)

NOWHERE = (None, None)
BACK = (10, 10)
CENTRE = (50, 50)
BOX = (90, 50)

# Each case holds an action, its expected xt_delta and xt_turnover_risk (base model), and xt_adjusted (adjusted model).
EXAMPLES = {
    "completed pass": (make_action(destination=BOX), 0.09238, 0, 0.09238),
    "long ball": (
        make_action(destination=BOX, is_long_ball=True),
        0.09238,
        0,
        0.106237,
    ),
    "cross": (
        make_action(kind="cross", destination=BOX, is_long_ball=True),
        0.09238,
        0,
        0.069285,
    ),
    "failed ambitious pass": (
        make_action(outcome=False, destination=BOX),
        0,
        0.01948,
        -0.013636,
    ),
    "pass without outcome": (
        make_action(outcome=None, destination=(55, 50)),
        0,
        0.01948,
        -0.01948,
    ),
    "pass backwards": (make_action(origin=BOX, destination=CENTRE), 0, 0, -0.09238),
    "cross backwards": (
        make_action(kind="cross", origin=BOX, destination=CENTRE),
        0,
        0,
        -0.09238,
    ),
    "pass without origin": (
        make_action(origin=NOWHERE, destination=BOX),
        0.11186,
        0,
        0.11186,
    ),
    "pass without destination": (make_action(), 0, 0, -0.01948),
    "carry": (
        make_action("ball-carries", "ball-carry", None, (0, 0), (100, 100)),
        0.03154,
        0,
        0.03154,
    ),
    "carry without destination": (
        make_action("ball-carries", "ball-carry"),
        0,
        0,
        -0.01948,
    ),
    "dribble won": (make_action("dribbles", "dribble", True, BOX), 0, 0, 0.022372),
    "dribble lost": (
        make_action("dribbles", "dribble", None, BOX),
        0,
        0.11186,
        -0.11186,
    ),
    "interception": (
        make_action("defensive", "interception", None, BACK),
        0,
        0,
        0.003895,
    ),
    "recovery": (
        make_action("defensive", "ball-recovery", None, BACK),
        0,
        0,
        0.0027265,
    ),
    "tackle won": (make_action("defensive", "tackle", True, BACK), 0, 0, 0.0019475),
    "tackle lost": (make_action("defensive", "tackle", False, BACK), 0, 0, -0.0019475),
    "tackle in a duel": (make_action("duels", "tackle", True, BACK), 0, 0, 0),
    "clearance off the pitch": (
        make_action("defensive", "clearance", True, (-5, 120)),
        0,
        0,
        0,
    ),
}


@pytest.mark.parametrize("name", EXAMPLES)
def test_base_and_adjusted_xt_match_expected_values(spark, name):
    event, *expected = EXAMPLES[name]
    valued_df = with_adjusted_value(
        value_events(make_df(spark, schemas.EVENTS, [event]))
    )
    assert values(valued_df, "xt_delta", "xt_turnover_risk", "xt_adjusted") == [
        tuple(expected)
    ]


def test_geometry_clamps_zone_indices_but_not_coordinates(spark):
    events = [
        make_action(origin=(0, 0), destination=(100, 100)),
        make_action(origin=(-5, 120), destination=(50, None)),
    ]
    valued_df = value_events(make_df(spark, schemas.EVENTS, events))
    assert values(valued_df, "x_origen_m", "progression_x_m", "distance_m", *ZONES) == [
        (-5.25, 57.75, None, 0, 7, 6, None),
        (0, 105, 125.096, 0, 0, 11, 7),
    ]


def test_pitch_grid_and_weights_are_configurable(spark):
    events = make_df(
        spark,
        schemas.EVENTS,
        [make_action(kind="cross", origin=(10, 50), destination=(60, 50))],
    )
    valued_df = with_adjusted_value(
        value_events(events, Pitch(100, 50, ((0.1, 0.3),))), ActionWeights(cross=0.5)
    )
    assert values(valued_df, "distance_m", "xt_delta", "xt_adjusted") == [
        (50, 0.2, 0.1)
    ]


def test_pitch_rejects_non_rectangular_grid():
    with pytest.raises(ValueError, match="rectangle"):
        Pitch(threat=((0.1, 0.2), (0.1,)))


def test_clean_shots_mirrors_x_and_drops_own_goals_and_placeholders(spark):
    raw_shots = make_df(
        spark,
        schemas.SHOTS,
        [make_shot(xg=None), make_shot("goal", goal_type="own"), {"match_id": 1}],
    )
    assert values(clean_shots(raw_shots), "x_m", "y_m", "xg", "xgot") == [
        (94.5, 34, 0, 0)
    ]


def test_context_join_preserves_row_count_and_extra_columns(spark):
    calendar = current_calendar(
        make_df(
            spark, schemas.CALENDAR, [make_calendar_row(), make_calendar_row(round=2)]
        )
    )
    lineups = clean_lineups(
        make_df(
            spark,
            schemas.LINEUPS,
            [make_lineup_row(), make_lineup_row(minutes_played=5)],
        ),
        calendar,
    )
    events = make_df(
        spark,
        schemas.EVENTS,
        [
            make_action(),
            make_action(),
            make_action(player_id=2),
            make_action(match_id=2),
        ],
    )
    actions = refine_actions(
        with_column_exprs(events, position="'left'", **{"a.b": "7"}), lineups, calendar
    )
    assert actions.columns == [*ACTION_COLUMNS, "feed_position", "a.b"]
    assert values(actions, "round", "team_name", "`a.b`") == [
        (2, "Reds", 7),
        (2, "Reds", 7),
        (2, None, 7),
        (None, None, 7),
    ]
