"""Data profiling for the feed: action type counts, value distributions and sample rows."""

from collections.abc import Collection

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import asc_nulls_last, col, desc, row_number

from halfspace.frames import (
    aggregate,
    with_column_exprs,
    join_null_safe,
    project,
    union_all,
)
from halfspace.functions.numeric import from_fixed_point, to_fixed_point
from halfspace.functions.threat import ADJUSTED_PLACES
from halfspace.operators.calendar import with_season
from halfspace.operators.lineups import APPEARANCE_KEY
from halfspace.operators.sampling import sample_rows
from halfspace.operators.skew import broadcast_if_small

ACTION_TYPE_KEYS = ["event_category", "event_action_type"]


def category_counts(events: DataFrame) -> DataFrame:
    """Count actions per category, sorted by descending count."""
    return aggregate(events, ["event_category"], actions="count(*)").orderBy(
        desc("actions"), "event_category"
    )


def action_catalog(events: DataFrame) -> DataFrame:
    """Count actions per category and type, ranking both by count. The global window sees only one row per category."""
    type_counts = aggregate(events, ACTION_TYPE_KEYS, actions="count(*)")
    categories = with_column_exprs(
        aggregate(type_counts, ["event_category"], category_actions="sum(actions)"),
        category_place="row_number() OVER (ORDER BY category_actions DESC, event_category)",
    )
    return with_column_exprs(
        join_null_safe(type_counts, categories, ["event_category"]),
        type_place="""row_number() OVER (
            PARTITION BY event_category ORDER BY actions DESC, event_action_type NULLS LAST)""",
    )


def outcome_counts(
    events: DataFrame, types: Collection[str] = ("tackle", "dribble")
) -> DataFrame:
    """Count actions of the given types by outcome: won, lost or null."""
    filtered = events.filter(col("event_action_type").isin(list(types)))
    return aggregate(filtered, [*ACTION_TYPE_KEYS, "outcome"], actions="count(*)")


def xt_distribution(adjusted_events: DataFrame) -> DataFrame:
    """Compute the count, mean, sample standard deviation and exact quartiles of adjusted xT per action type.

    Actions are pre-aggregated into value counts, as the grid and weights allow only a few thousand distinct values.
    """
    typed_events = adjusted_events.filter("event_action_type IS NOT NULL")
    window = f"OVER (PARTITION BY {', '.join(ACTION_TYPE_KEYS)})"
    fixed_point_xt = to_fixed_point("xt_adjusted", ADJUSTED_PLACES)
    value_counts = with_column_exprs(
        aggregate(typed_events, [*ACTION_TYPE_KEYS, "xt_adjusted"], times="count(*)"),
        mean_units=f"sum(times * {fixed_point_xt}) {window} / sum(times) {window}",
    )
    variance = f"try_divide(sum(times * pow({fixed_point_xt} - mean_units, 2)), sum(times) - 1)"
    return aggregate(
        value_counts,
        ACTION_TYPE_KEYS,
        actions="sum(times)",
        xt_mean=from_fixed_point("max(mean_units)", ADJUSTED_PLACES),
        xt_std=from_fixed_point(f"sqrt({variance})", ADJUSTED_PLACES),
        xt_min="min(xt_adjusted)",
        xt_q25="percentile(xt_adjusted, 0.25, times)",
        xt_median="percentile(xt_adjusted, 0.5, times)",
        xt_q75="percentile(xt_adjusted, 0.75, times)",
        xt_max="max(xt_adjusted)",
    )


def approximate_xt_quantiles(
    adjusted_events: DataFrame, calendar: DataFrame, accuracy: int = 400
) -> DataFrame:
    """Estimate adjusted xT quantiles per season and action type, with relative rank error up to ``1 / accuracy``."""
    probabilities = {"xt_q25": 0.25, "xt_median": 0.5, "xt_q75": 0.75, "xt_q95": 0.95}
    quantiles = aggregate(
        with_season(adjusted_events.filter("event_action_type IS NOT NULL"), calendar),
        ["season_id", *ACTION_TYPE_KEYS],
        actions="count(*)",
        estimates=f"percentile_approx(xt_adjusted, array{tuple(probabilities.values())}, {int(accuracy)})",
    )
    return with_column_exprs(
        quantiles, **{name: f"estimates[{i}]" for i, name in enumerate(probabilities)}
    ).drop("estimates")


def approximate_coverage(
    events: DataFrame, calendar: DataFrame, relative_error: float = 0.02
) -> DataFrame:
    """Count actions, distinct players and appearances per category and season, with a rollup under a null season.

    Only the player count is approximate. Actions are pre-aggregated by appearance before the calendar join.
    """
    appearances = with_season(
        aggregate(events, [*APPEARANCE_KEY, "event_category"], actions="count(*)"),
        calendar,
    )
    return aggregate(
        with_column_exprs(appearances, season_id="explode(array(season_id, NULL))"),
        ["season_id", "event_category"],
        actions="sum(actions)",
        players=f"least(approx_count_distinct(player_id, {float(relative_error)}D), count(*))",
        appearances="count(*)",
    )


def event_preview(
    events: DataFrame,
    lineups: DataFrame,
    calendar: DataFrame,
    categories: Collection[str] = ("passes", "shots", "duels"),
    n: int = 10,
) -> DataFrame:
    """Return the first ``n`` actions in the given categories, ordered by round, match and player.

    These must come from the first ``n`` matches with such actions, so only those matches' rows are fetched and sorted.
    """
    filtered = events.filter(col("event_category").isin(list(categories)))
    matches = (
        project(filtered, "match_id")
        .distinct()
        .join(project(calendar, "match_id", "round"), "match_id", "left")
    )
    first_matches = (
        matches.orderBy(asc_nulls_last("round"), "match_id").limit(n).collect()
    )
    match_filter = col("match_id").isin([match.match_id for match in first_matches])
    match_details = project(
        calendar.filter(match_filter), "match_id", "round", "home_team"
    )

    event_columns = [
        *APPEARANCE_KEY,
        "event_category",
        "player_coordinates_x",
        "player_coordinates_y",
    ]
    order = [asc_nulls_last(name) for name in ("round", *event_columns)]
    preview = (
        project(filtered.filter(match_filter), *event_columns)
        .join(broadcast_if_small(match_details, len(first_matches)), "match_id", "left")
        .orderBy(*order)
        .limit(n)
        .withColumn("line_no", row_number().over(Window.orderBy(*order)))
        .join(
            project(lineups.filter(match_filter), *APPEARANCE_KEY, "player_name"),
            APPEARANCE_KEY,
            "left",
        )
    )
    return project(
        preview,
        "line_no",
        "round",
        "match_id",
        "home_team",
        "player_id",
        "player_name",
        *event_columns[2:],
    )


def sample_for_spot_check(
    valued_events: DataFrame,
    shots: DataFrame,
    lineups: DataFrame,
    n: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Union reproducible random samples of ``n`` rows each from actions with coordinates, shots and lineups."""
    events_with_coordinates = valued_events.filter("player_coordinates_x IS NOT NULL")
    sources = {
        "actions": project(
            events_with_coordinates,
            *APPEARANCE_KEY,
            label="event_category",
            x_m="x_origen_m",
            y_m="y_origen_m",
        ),
        "shots": project(shots, *APPEARANCE_KEY, "shot_type AS label", "x_m", "y_m"),
        "lineups": project(lineups, *APPEARANCE_KEY, label="position"),
    }
    return union_all(
        project(sample_rows(df, n, seed), f"'{name}' AS source_name", "*")
        for name, df in sources.items()
    )
