"""Enrich actions with geometry, expected threat and context. No step drops or duplicates an action."""

from pyspark.sql import DataFrame

from halfspace import schemas
from halfspace.frames import aggregate, with_column_exprs, project, quoted
from halfspace.functions import threat
from halfspace.functions.numeric import round_half_away
from halfspace.functions.pitch import STANDARD_PITCH, Pitch
from halfspace.operators.lineups import APPEARANCE_KEY
from halfspace.operators.packing import packed, unpacked
from halfspace.operators.skew import HotKeys, join_hot_keys, join_many_to_one
from halfspace.sources.scope import RangePartitioning, CopartitionedJoin
from halfspace.sources.scratch import materialize

COORDINATES = (
    "player_coordinates_x",
    "player_coordinates_y",
    "pass_end_coordinates_x",
    "pass_end_coordinates_y",
)
SHORT_VALUES = (*COORDINATES, "outcome", "keypass", "is_assist", "is_long_ball")
MATCH_CONTEXT = ("season_id", "round", "home_team", "away_team")
PLAYER_CONTEXT = ("team_name", "team_side", "player_name", "position")

# In these column names, "origen" is the action's origin, "destino" its destination and "zona" a threat grid cell.
METRES = (
    "x_origen_m",
    "y_origen_m",
    "x_destino_m",
    "y_destino_m",
    "progression_x_m",
    "distance_m",
)
ZONES = (
    "xt_zona_x_origen",
    "xt_zona_y_origen",
    "xt_zona_x_destino",
    "xt_zona_y_destino",
)
THREAT = ("xt_origen", "xt_destino", "xt_delta", "xt_turnover_risk")

ACTION_COLUMNS = (
    *schemas.EVENTS.names,
    *MATCH_CONTEXT,
    *PLAYER_CONTEXT,
    *METRES,
    *ZONES,
    *THREAT,
)


def with_metres(events: DataFrame, pitch: Pitch = STANDARD_PITCH) -> DataFrame:
    """Add origin, destination, forward progression and distance in metres, rounding only the results to 3 decimals."""
    from_x, from_y, to_x, to_y = COORDINATES
    coords = (
        pitch.x_metres(from_x),
        pitch.y_metres(from_y),
        pitch.x_metres(to_x),
        pitch.y_metres(to_y),
    )
    dx = f"({coords[2]} - {coords[0]})"
    dy = f"({coords[3]} - {coords[1]})"
    exprs = (*coords, dx, f"sqrt({dx} * {dx} + {dy} * {dy})")
    return with_column_exprs(
        events,
        **{
            name: round_half_away(expr, 3)
            for name, expr in zip(METRES, exprs, strict=True)
        },
    )


def with_zones(events: DataFrame, pitch: Pitch = STANDARD_PITCH) -> DataFrame:
    """Add the origin and destination grid cells."""
    from_x, from_y, to_x, to_y = COORDINATES
    zones = (
        pitch.zone_x(from_x),
        pitch.zone_y(from_y),
        pitch.zone_x(to_x),
        pitch.zone_y(to_y),
    )
    return with_column_exprs(events, **dict(zip(ZONES, zones, strict=True)))


def value_events(events: DataFrame, pitch: Pitch = STANDARD_PITCH) -> DataFrame:
    """Add geometry and the base xT model's threat gain (``xt_delta``) and turnover risk, without a shuffle."""
    with_threat = with_column_exprs(
        with_zones(with_metres(events, pitch), pitch),
        xt_origen=f"coalesce({pitch.threat_at('xt_zona_x_origen', 'xt_zona_y_origen')}, 0D)",
        xt_destino=pitch.threat_at("xt_zona_x_destino", "xt_zona_y_destino"),
    )
    return with_column_exprs(
        with_threat, xt_delta=threat.GAIN, xt_turnover_risk=threat.TURNOVER_RISK
    )


def with_adjusted_value(
    valued_events: DataFrame, weights: threat.ActionWeights = threat.STANDARD_WEIGHTS
) -> DataFrame:
    """Add the unclipped change in threat (``xt_signed_delta``) and the adjusted xT model's value (``xt_adjusted``)."""
    with_signed_delta = with_column_exprs(
        valued_events, xt_signed_delta=threat.SIGNED_DELTA
    )
    return with_column_exprs(
        with_signed_delta, xt_adjusted=threat.adjusted_value(weights)
    )


def adjusted_actions(adjusted_events: DataFrame) -> DataFrame:
    """Select the event schema columns and the two adjusted xT columns for storage."""
    return project(
        adjusted_events, *schemas.EVENTS.names, "xt_signed_delta", "xt_adjusted"
    )


def count_actions(events: DataFrame) -> DataFrame:
    """Count ``actions`` per match and player."""
    return aggregate(events, APPEARANCE_KEY, actions="count(*)")


def _actions_by_match(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Count ``actions`` per match, and per player for the few matches large enough to contain a hot key."""
    match_counts = materialize(aggregate(events, ["match_id"], actions="count(*)"))
    hot_matches = HotKeys.among(match_counts, ["match_id"], "actions")
    return match_counts, (
        materialize(count_actions(hot_matches.only(events)))
        if hot_matches
        else count_actions(events.limit(0))
    )


def with_context(
    events: DataFrame,
    lineups: DataFrame,
    calendar: DataFrame,
    ranges: RangePartitioning | None = None,
) -> DataFrame:
    """Add match and player attributes, leaving nulls where the calendar or lineups have no matching row.

    The attributes are first combined per match and player so that the actions, by far the largest table, are joined once.
    With match ``ranges``, all three inputs are instead co-partitioned like the output table, and ``_range`` is added.
    """
    match_counts, appearances = (
        _actions_by_match(events)
        if ranges
        else (None, materialize(count_actions(events)))
    )
    hot_keys = HotKeys.among(appearances, APPEARANCE_KEY, "actions")
    matches = project(calendar, "match_id", *MATCH_CONTEXT)
    players = project(lineups, *APPEARANCE_KEY, *PLAYER_CONTEXT)
    context = (
        appearances.drop("actions")
        .join(matches, "match_id", "left")
        .join(players, APPEARANCE_KEY, "left")
    )
    if ranges is None:
        return join_many_to_one(events, context, APPEARANCE_KEY, "left", hot_keys)
    joiner = CopartitionedJoin(match_counts, ranges, APPEARANCE_KEY, "actions")
    partitioned = joiner.place(
        packed(hot_keys.without(events) if hot_keys else events, SHORT_VALUES)
    )
    enriched = joiner.join(
        unpacked(joiner.join(partitioned, players, "left"), SHORT_VALUES),
        matches,
        "left",
    ).drop("_share")
    if hot_keys is None:
        return enriched
    return enriched.unionByName(
        with_column_exprs(
            join_hot_keys(events, context, APPEARANCE_KEY, "left", hot_keys),
            _range=ranges.formula,
        )
    )


def refine_actions(
    raw_events: DataFrame,
    lineups: DataFrame,
    calendar: DataFrame,
    pitch: Pitch = STANDARD_PITCH,
    ranges: RangePartitioning | None = None,
) -> DataFrame:
    """Enrich every raw action with context, geometry and threat.

    Columns outside the event schema pass through, prefixed with ``feed_`` if they collide with an added column.
    Given the output table's ``ranges``, the actions are shuffled only once, before the added columns widen the rows.
    """
    extra_columns = [
        name for name in raw_events.columns if name not in schemas.EVENTS.names
    ]
    rename_map = {
        name: f"feed_{name}" if name.lower() in ACTION_COLUMNS else name
        for name in extra_columns
    }
    actions = value_events(
        with_context(
            raw_events.withColumnsRenamed(rename_map), lineups, calendar, ranges
        ),
        pitch,
    )
    return project(
        actions,
        *ACTION_COLUMNS,
        *map(quoted, rename_map.values()),
        *(["_range"] if ranges else []),
    )
