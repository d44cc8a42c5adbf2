"""Compute home win, draw and away win probabilities, treating each shot as an independent trial with probability xG.

Direct convolution requires collecting all of a match's shots. The characteristic function of the goal difference
avoids this: it is a product over the shots, so its logarithm is a sum aggregation. Because the difference is an
integer, evaluating the function at the K angles (k + 1/2) * pi / K gives exact probabilities as long as the difference
stays below 2K (R. B. Davies, "Numerical inversion of a characteristic function", Biometrika 60, 1973):

    p_draw          = mean of the real parts
    p_home - p_away = mean of the imaginary parts, each times cot(angle / 2)

A typical match needs about eight angles. None needs more than 80, since terms below e^-45 are lost in double precision.
"""

from pyspark.sql import DataFrame

from halfspace.frames import aggregate, with_column_exprs, project
from halfspace.functions.numeric import snap_to_decimal
from halfspace.operators.skew import prepare_skew_join

_NEGLIGIBLE_EXPONENT = 45

# By Bernstein's inequality, the probability that the goal difference is further than this from its mean is negligible.
_TAIL_CUTOFF = "(10 * spread + 30)"


def _round_probability(expr: str) -> str:
    """Clamp to [0, 1] and round off floating-point error so that impossible and certain outcomes are exactly 0 and 1."""
    return snap_to_decimal(f"least(greatest({expr}, 0D), 1D)", 14)


def expected_points(shots: DataFrame) -> DataFrame:
    """Return each match's outcome probabilities, with the shot count and expected points of each side."""
    shot_probs = project(
        shots.filter("is_home IS NOT NULL"),
        "match_id",
        side="if(is_home, 1, -1)",
        p="least(greatest(xg, 0D), 1D)",
    )
    matches = aggregate(
        shot_probs,
        ["match_id"],
        home_shots="count_if(side > 0)",
        away_shots="count_if(side < 0)",
        lead="sum(side * p)",
        spread="sqrt(sum(p * (1 - p)))",
    )
    matches = project(
        with_column_exprs(
            matches,
            angles=f"floor(least(greatest(home_shots, away_shots), abs(lead) + {_TAIL_CUTOFF}) / 2) + 1",
        ),
        "match_id",
        "home_shots",
        "away_shots",
        "angles",
        certain_winner=f"if(abs(lead) > {_TAIL_CUTOFF}, signum(lead), NULL)",
        # The modulus of the characteristic function is at most exp(-2 * (spread * angle / pi) ^ 2).
        needed=f"least(angles, ceil(try_divide(angles * sqrt({_NEGLIGIBLE_EXPONENT} / 2), spread)))",
    )
    terms = with_column_exprs(
        shot_probs.join(prepare_skew_join(matches, "match_id"), "match_id"),
        k="explode(sequence(0, if(certain_winner IS NULL, needed - 1, 0)))",
    )
    match_columns = ["match_id", "home_shots", "away_shots", "certain_winner"]
    characteristic_values = aggregate(
        with_column_exprs(terms, angle="(k + 0.5D) * pi() / angles"),
        [*match_columns, "angles", "angle"],
        modulus="exp(sum(log1p(-2 * p * (1 - p) * (1 - cos(angle)))) / 2)",
        phase="sum(side * atan2(p * sin(angle), 1 - p + p * cos(angle)))",
    )
    outcomes = aggregate(
        characteristic_values,
        match_columns,
        draw="if(certain_winner IS NULL, sum(modulus * cos(phase) / angles), 0D)",
        edge="coalesce(certain_winner, sum(modulus * sin(phase) * cot(angle / 2) / angles))",
    )
    probabilities = project(
        outcomes,
        "match_id",
        "home_shots",
        "away_shots",
        p_home=_round_probability("(1 - draw + edge) / 2"),
        p_draw=_round_probability("draw"),
        p_away=_round_probability("(1 - draw - edge) / 2"),
    )
    return with_column_exprs(
        probabilities,
        home_points="3 * p_home + p_draw",
        away_points="3 * p_away + p_draw",
    )
