"""Player aggregates across all seasons.

The feed's placeholder ID for unidentified players spans the entire dataset, which makes it a skewed key.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfspace.frames import aggregate, with_column_exprs, project
from halfspace.functions.football import IS_PASS
from halfspace.functions.numeric import exact_sum, per_90
from halfspace.functions.pitch import THREAT_PLACES
from halfspace.operators.lineups import APPEARANCE_KEY
from halfspace.operators.measures import MEASURE_PLACES
from halfspace.operators.ordering import RangePartitionedWindow
from halfspace.operators.skew import HotKeys
from halfspace.operators.teams import filter_by_team
from halfspace.sources.scratch import materialize


def club_spells(player_matches: DataFrame, calendar: DataFrame) -> DataFrame:
    """Group each player's consecutive matches for the same team into spells, ordered by kick-off time.

    Returning to a former team starts a new spell.
    """
    kick_offs = project(
        calendar.filter("start_timestamp IS NOT NULL"), "match_id", "start_timestamp"
    )
    matches = project(
        filter_by_team(player_matches),
        *APPEARANCE_KEY,
        "team_name",
        "minutes_played",
        "xt_total",
    )
    spell_matches = (
        RangePartitionedWindow.of(
            matches.join(kick_offs, "match_id"),
            ["player_id"],
            ["start_timestamp", "match_id"],
        )
        .with_previous("team_name", "team_before")
        .with_running_sums(spell_no="int(NOT team_name <=> team_before)")
        .rows()
    )
    spells = aggregate(
        with_column_exprs(spell_matches, spell_no="int(spell_no)"),
        ["player_id", "spell_no", "team_name"],
        previous_team="max(nullif(team_before, team_name))",
        first_start="min(start_timestamp)",
        last_start="max(start_timestamp)",
        matches="count(*)",
        total_minutes="coalesce(sum(minutes_played), 0)",
        xt_total=exact_sum("xt_total", MEASURE_PLACES),
    )
    return with_column_exprs(spells, xt_p90=per_90("xt_total"))


def _count_per_value(measurements: DataFrame) -> DataFrame:
    """Pre-aggregate measurements into value frequencies per player.

    Values are in metres with three decimal places, so a player has at most one row per millimetre of each measure.
    """
    measures = ("x", "y", "length")
    by_value = measurements.groupingSets(
        [["player_id", name] for name in measures], "player_id", *measures
    )
    return by_value.agg(F.sum("times").alias("times"))


def career_profiles(valued_events: DataFrame) -> DataFrame:
    """Compute each player's career counts, threat totals, median pitch position and pass length percentiles."""
    per_match = aggregate(
        valued_events,
        APPEARANCE_KEY,
        actions="count(*)",
        xt_total=exact_sum("xt_delta", THREAT_PLACES),
        xt_turnover_risk=exact_sum("xt_turnover_risk", THREAT_PLACES),
    )
    threat_sums = {
        name: exact_sum(name, THREAT_PLACES)
        for name in ("xt_total", "xt_turnover_risk")
    }
    totals = materialize(
        aggregate(
            per_match,
            ["player_id"],
            actions="sum(actions)",
            matches="count(*)",
            **threat_sums,
        )
    )

    pass_length = f"if({IS_PASS}, distance_m, NULL)"
    measurements = project(
        valued_events,
        "player_id",
        x="x_origen_m",
        y="y_origen_m",
        length=pass_length,
        times="1L",
    )
    if hot_keys := HotKeys.among(totals, ["player_id"], "actions"):
        measurements = hot_keys.without(measurements).unionByName(
            _count_per_value(hot_keys.only(measurements))
        )
    quantiles = aggregate(
        measurements,
        ["player_id"],
        median_x_m="percentile(x, 0.5, times)",
        median_y_m="percentile(y, 0.5, times)",
        lengths="percentile(length, array(0.5, 0.9), times)",
    )
    profiles = with_column_exprs(
        totals.join(quantiles, "player_id"),
        median_pass_m="lengths[0]",
        long_pass_m="lengths[1]",
    )
    return profiles.drop("lengths")
