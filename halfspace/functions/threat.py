"""Two expected-threat (xT) models for valuing actions: gain/risk and adjusted value.

Both use an action's category, type and outcome, its origin xT (``xt_origen``, 0 if unknown) and its destination xT
(``xt_destino``, null if unknown).
"""

from dataclasses import dataclass

from halfspace.functions import football as fb
from halfspace.functions.numeric import snap_to_decimal
from halfspace.functions.pitch import THREAT_PLACES

# Decimal places in the product of an xT value (five places) and a weight (two places).
ADJUSTED_PLACES = THREAT_PLACES + 2

SIGNED_DELTA = snap_to_decimal("coalesce(xt_destino, 0D) - xt_origen", THREAT_PLACES)

# The gain/risk model has two separate metrics: xT gained by a completed move and xT lost in a turnover.
GAIN = f"if({fb.IS_COMPLETED_MOVE} AND xt_destino > xt_origen, {SIGNED_DELTA}, 0D)"
TURNOVER_RISK = f"if(({fb.IS_PASS} OR {fb.IS_DRIBBLE}) AND {fb.FAILED}, xt_origen, 0D)"


@dataclass(frozen=True)
class ActionWeights:
    """Parameters of the adjusted-value model. Weights have two decimal places."""

    failed_ambitious_pass: float = -0.70
    ambitious_pass_metres: float = 20
    cross: float = 0.75
    long_ball: float = 1.15
    long_ball_metres: float = 25
    dribble_won: float = 0.20
    interception: float = 0.50
    recovery: float = 0.35
    tackle_won: float = 0.25
    tackle_lost: float = -0.25


STANDARD_WEIGHTS = ActionWeights()


def adjusted_value(weights: ActionWeights = STANDARD_WEIGHTS) -> str:
    """Compute an action's signed adjusted value as its weight times a base value.

    The base value is the xT delta for carries and completed passes with a known destination, and the origin xT otherwise.
    Requires ``xt_signed_delta`` and ``progression_x_m`` in addition to the columns used by both models.
    """
    is_completed = (
        f"if({fb.IS_PASS}, {fb.SUCCEEDED} AND xt_destino IS NOT NULL, {fb.IS_CARRY})"
    )
    is_ambitious = f"is_long_ball OR progression_x_m > {weights.ambitious_pass_metres}D"
    pass_weight = f"""CASE
        WHEN NOT {is_completed} THEN if({is_ambitious}, {weights.failed_ambitious_pass}D, -1D)
        WHEN xt_signed_delta <= 0 THEN 1D
        WHEN {fb.IS_CROSS} THEN {weights.cross}D
        WHEN is_long_ball AND progression_x_m > {weights.long_ball_metres}D THEN {weights.long_ball}D
        ELSE 1D END"""
    defensive_weight = f"""CASE
        WHEN {fb.IS_INTERCEPTION} THEN {weights.interception}D
        WHEN {fb.IS_RECOVERY} THEN {weights.recovery}D
        WHEN {fb.IS_TACKLE} THEN if({fb.SUCCEEDED}, {weights.tackle_won}D, {weights.tackle_lost}D)
        ELSE 0D END"""
    weight = f"""CASE
        WHEN {fb.IS_PASS} THEN {pass_weight}
        WHEN {fb.IS_CARRY} THEN 1D
        WHEN {fb.IS_DRIBBLE} THEN if({fb.SUCCEEDED}, {weights.dribble_won}D, -1D)
        WHEN {fb.IS_DEFENSIVE} THEN {defensive_weight}
        ELSE 0D END"""
    return snap_to_decimal(
        f"{weight} * if({is_completed}, xt_signed_delta, xt_origen)", ADJUSTED_PLACES
    )
