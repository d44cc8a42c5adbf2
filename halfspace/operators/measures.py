"""Definitions of the 25 player-match measures, shared by the player, team and season tables."""

from dataclasses import dataclass

from halfspace.functions import football as fb
from halfspace.functions.numeric import (
    exact_sum,
    feed_sum_parts,
    sum_of_parts,
    sum_fixed_point,
    to_fixed_point,
)
from halfspace.functions.pitch import THREAT_PLACES

# Threat and expected goals are rounded per player and match; all rollups sum these rounded values.
MEASURE_PLACES = 4

# Shooting added value (SAV) is xGOT minus xG. Blocked shots are excluded because they do not reflect shot execution.
SHOT_ADDED_VALUE = {"value": "xgot", "minus": "xg", "condition": fb.IS_UNBLOCKED}


@dataclass(frozen=True)
class Measure:
    """An aggregate over a player's actions or shots in one match, with its column names in the rollup tables.

    ``terms`` are the per-row SQL expressions to sum. ``from_terms`` is an aggregate expression template whose
    ``{0}`` and ``{1}`` placeholders take either the terms or their partial sums.
    """

    name: str
    terms: tuple[str, ...]
    from_terms: str
    is_count: bool
    in_season: str
    in_team: str

    @property
    def formula(self) -> str:
        return self.from_terms.format(*self.terms)

    def total(self, column: str) -> str:
        """Return a SQL expression for the exact sum of a column that holds this measure."""
        return f"sum({column})" if self.is_count else exact_sum(column, MEASURE_PLACES)


def threat_sum(value: str, condition: str = "true", places: int = THREAT_PLACES) -> str:
    """Return a SQL expression for the exact threat sum of actions matching ``condition``, rounded to four decimals."""
    return exact_sum(f"if({condition}, {value}, 0D)", places, MEASURE_PLACES)


def _count_measure(
    name: str,
    *conditions: str,
    rolled_up: str | None = None,
    in_team: str | None = None,
) -> Measure:
    terms = (f"if({' AND '.join(conditions) or 'true'}, 1Y, 0Y)",)
    agg_template = "coalesce(sum({0}), 0)"
    return Measure(
        name,
        terms,
        agg_template,
        is_count=True,
        in_season=rolled_up or name,
        in_team=in_team or rolled_up or name,
    )


def _threat_measure(
    name: str, value: str, condition: str = "true", in_season: str | None = None
) -> Measure:
    terms = (to_fixed_point(f"if({condition}, {value}, 0D)", THREAT_PLACES),)
    agg_template = sum_fixed_point("{0}", THREAT_PLACES, MEASURE_PLACES)
    return Measure(
        name,
        terms,
        agg_template,
        is_count=False,
        in_season=in_season or name,
        in_team=name,
    )


def _xg_measure(name: str, in_team: str | None = None, **sum_kwargs: str) -> Measure:
    agg_template = sum_of_parts("{0}", "{1}", MEASURE_PLACES)
    return Measure(
        name,
        feed_sum_parts(**sum_kwargs),
        agg_template,
        is_count=False,
        in_season=name,
        in_team=in_team or name,
    )


ACTION_MEASURES = (
    _threat_measure("xt_total", "xt_delta"),
    _threat_measure("xt_passes", "xt_delta", fb.IS_PASS),
    _threat_measure("xt_carries", "xt_delta", fb.IS_CARRY),
    _threat_measure(
        "xt_turnover_risk", "xt_turnover_risk", in_season="xt_turnover_risk_total"
    ),
    _count_measure("passes_total", fb.IS_PASS),
    _count_measure("passes_completed", fb.IS_PASS, fb.SUCCEEDED),
    _count_measure("crosses_total", fb.IS_CROSS),
    _count_measure("crosses_completed", fb.IS_CROSS, fb.SUCCEEDED),
    _count_measure("key_passes", "keypass", rolled_up="key_passes_total"),
    _count_measure("assists_total", "is_assist"),
    _count_measure(
        "progressive_passes",
        fb.IS_PASS,
        fb.IS_PROGRESSIVE,
        rolled_up="prog_passes_total",
    ),
    _count_measure(
        "progressive_carries",
        fb.IS_CARRY,
        fb.IS_PROGRESSIVE,
        rolled_up="prog_carries_total",
    ),
    _count_measure("dribbles_total", fb.IS_DRIBBLE),
    _count_measure("dribbles_completed", fb.IS_DRIBBLE, fb.SUCCEEDED),
    _count_measure("recoveries", fb.IS_RECOVERY, rolled_up="recoveries_total"),
    _count_measure(
        "interceptions", fb.IS_INTERCEPTION, rolled_up="interceptions_total"
    ),
    _count_measure("tackles_total", fb.IS_TACKLE),
    _count_measure(
        "tackles_won", fb.IS_TACKLE, fb.SUCCEEDED, rolled_up="tackles_won_total"
    ),
    _count_measure("clearances", fb.IS_CLEARANCE, rolled_up="clearances_total"),
    _count_measure("blocks", fb.IS_BLOCK, rolled_up="blocks_total"),
)

SHOT_MEASURES = (
    _count_measure("shots_total", in_team="shots_for"),
    _count_measure("goals_total", fb.IS_GOAL, in_team="goals_for"),
    _xg_measure("xg_total", value="xg", in_team="xg_for"),
    _xg_measure("xgot_total", value="xgot", in_team="xgot_for"),
    _xg_measure("sav_total", **SHOT_ADDED_VALUE),
)

MEASURES = (*ACTION_MEASURES, *SHOT_MEASURES)
