"""Per-match aggregates for players and teams."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from halfspace.frames import aggregate, with_column_exprs, project
from halfspace.functions.football import IS_CARRY, IS_PASS, match_result
from halfspace.functions.numeric import percentage, round_half_away
from halfspace.functions.threat import ADJUSTED_PLACES
from halfspace.operators.bundling import sum_within_partitions
from halfspace.operators.lineups import APPEARANCE_KEY, LINEUP_COLUMNS
from halfspace.operators.measures import (
    ACTION_MEASURES,
    MEASURE_PLACES,
    MEASURES,
    SHOT_MEASURES,
    Measure,
    threat_sum,
)
from halfspace.sources.scope import RangePartitioning, CopartitionedJoin

TEAM_MATCH_COLUMNS = """
    season_id round match_id team_name team_side opponent_name goals_for goals_against match_result
    xg_for xg_against xg_diff xgot_for xgot_against shots_for shots_against sav_total
    xt_total xt_passes xt_carries xt_turnover_risk xt_conceded
    passes_total passes_completed pass_accuracy_pct possession_proxy_pct prog_passes_total prog_carries_total
    crosses_total crosses_completed key_passes_total assists_total dribbles_total dribbles_completed
    recoveries_total interceptions_total tackles_total tackles_won_total clearances_total blocks_total
""".split()

# Maps each output column to its source column in the opponent's row.
_OPPONENT_COLUMN_MAP = {
    "opponent_name": "team_name",
    "goals_against": "goals_for",
    "shots_against": "shots_for",
    "xg_against": "xg_for",
    "xgot_against": "xgot_for",
    "xt_conceded": "xt_total",
    "passes_allowed": "passes_completed",
}


def _aggregate_measures(
    df: DataFrame, measures: Sequence[Measure], shares: CopartitionedJoin | None
) -> DataFrame:
    """Aggregate measures per player and match, co-partitioning the result with ``shares`` if given.

    Rows are pre-aggregated within each task before the shuffle.
    """
    if not (shares and shares.is_bundled):
        totals = aggregate(
            df,
            APPEARANCE_KEY,
            **{measure.name: measure.formula for measure in measures},
        )
        return shares.place(totals) if shares else totals
    term_exprs, agg_exprs = {}, {}
    for measure in measures:
        aliased_terms = {
            f"{measure.name}_{i}": term for i, term in enumerate(measure.terms)
        }
        term_exprs |= aliased_terms
        agg_exprs[measure.name] = measure.from_terms.format(*aliased_terms)
    return aggregate(
        shares.place(
            sum_within_partitions(
                project(df, *APPEARANCE_KEY, **term_exprs), APPEARANCE_KEY
            )
        ),
        shares.key,
        **agg_exprs,
    )


def action_totals(
    valued_events: DataFrame, shares: CopartitionedJoin | None = None
) -> DataFrame:
    """Aggregate threat and action counts per player and match, including players without a lineup row."""
    return _aggregate_measures(valued_events, ACTION_MEASURES, shares)


def shot_totals(shots: DataFrame, shares: CopartitionedJoin | None = None) -> DataFrame:
    """Aggregate shots, goals, expected goals and shooting added value per player and match."""
    return _aggregate_measures(shots, SHOT_MEASURES, shares)


def _join_totals_to_lineups(
    lineups: DataFrame, *totals: DataFrame, shares: CopartitionedJoin | None = None
) -> DataFrame:
    """Every lineup row with its totals, 0 where it has none. All sides are unique and partitioned by the same key."""
    joined, join_key = (
        (shares.place(lineups), shares.key) if shares else (lineups, APPEARANCE_KEY)
    )
    for df in totals:
        joined = joined.join(df.hint("merge") if shares else df, join_key, "left")
    measure_exprs = {
        name: f"coalesce({name}, 0)"
        for df in totals
        for name in df.columns
        if name not in join_key
    }
    return project(
        joined, *(["_range"] if shares else []), *LINEUP_COLUMNS, **measure_exprs
    )


def player_match(
    lineups: DataFrame,
    valued_events: DataFrame,
    shots: DataFrame,
    partitioning: RangePartitioning | None = None,
) -> DataFrame:
    """Compute all 25 measures for each lineup row. Actions and shots without a lineup row are excluded.

    If the target table's ``partitioning`` is given, the join runs in its write partitions and ``_range`` is added.
    """
    copartitioned = partitioning and CopartitionedJoin(
        lineups, partitioning, APPEARANCE_KEY
    )
    return _join_totals_to_lineups(
        lineups,
        action_totals(valued_events, copartitioned),
        shot_totals(shots, copartitioned),
        shares=copartitioned,
    )


def adjusted_player_match(lineups: DataFrame, adjusted_events: DataFrame) -> DataFrame:
    """Compute each lineup row's threat under the second (adjusted) model, along with the first model's total."""
    totals = aggregate(
        adjusted_events,
        APPEARANCE_KEY,
        xt_total=threat_sum("xt_adjusted", places=ADJUSTED_PLACES),
        xt_passes=threat_sum("xt_adjusted", IS_PASS, ADJUSTED_PLACES),
        xt_carries=threat_sum("xt_adjusted", IS_CARRY, ADJUSTED_PLACES),
        xt_first_model=threat_sum("xt_delta"),
    )
    return _join_totals_to_lineups(lineups, totals)


def team_totals(player_matches: DataFrame) -> DataFrame:
    """Sum the 25 measures per team and match."""
    agg_exprs = {measure.in_team: measure.total(measure.name) for measure in MEASURES}
    return aggregate(
        player_matches,
        ["season_id", "match_id", "team_name", "team_side"],
        round="max(round)",
        **agg_exprs,
    )


def _opponent_value(column: str, partition_by: str) -> str:
    home, away = (
        f"max(if(team_side = '{side}', {column}, NULL)) OVER (PARTITION BY {partition_by})"
        for side in ("home", "away")
    )
    return f"CASE team_side WHEN 'home' THEN {away} WHEN 'away' THEN {home} END"


def team_match(
    player_matches: DataFrame, partitioning: RangePartitioning | None = None
) -> DataFrame:
    """Compute each team's match totals along with its opponent's, the result and a possession proxy.

    Only goals by listed players are counted, so own goals are excluded. A team without an opponent row gets a draw
    and nulls. Opponent values come from a window over the match, which reads the input once, unlike a self-join.

    If the target table's season ``partitioning`` is given, the window runs in its write partitions and ``_range`` is
    added. Each match must then belong to a single season, as it does in cleaned lineups.
    """
    totals, partition_by = team_totals(player_matches), "match_id"
    if partitioning:
        copartitioned = CopartitionedJoin(
            player_matches, partitioning, ["season_id", "match_id"]
        )
        totals, partition_by = copartitioned.place(totals), "_share, match_id"
    team_matches = with_column_exprs(
        with_column_exprs(
            totals,
            **{
                name: _opponent_value(source, partition_by)
                for name, source in _OPPONENT_COLUMN_MAP.items()
            },
        ),
        match_result=match_result("goals_for", "goals_against"),
        xg_diff=round_half_away("xg_for - xg_against", MEASURE_PLACES),
        pass_accuracy_pct=percentage("passes_completed", "passes_total"),
        possession_proxy_pct=percentage(
            "passes_completed", "passes_completed + passes_allowed"
        ),
    )
    return project(
        team_matches, *TEAM_MATCH_COLUMNS, *(["_range"] if partitioning else [])
    )
