"""Expected goals (xG) and pass completion models.

Training scans the input once. Similar rows are aggregated into weighted bins and the regression iterates over those
bins, whose number depends on the pitch size and the cardinality of the categorical features, not on the row count.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from halfspace.frames import aggregate, with_column_exprs, project
from halfspace.functions.football import IS_GOAL, IS_PASS, SUCCEEDED
from halfspace.functions.pitch import STANDARD_PITCH, Pitch
from halfspace.models.classifier import clamp, fit_classifier, held_out
from halfspace.operators.actions import COORDINATES, with_metres
from halfspace.operators.lineups import APPEARANCE_KEY
from halfspace.operators.skew import broadcast_or_prepare_skew_join
from halfspace.sources.scratch import materialize

GOAL_WIDTH_METRES = 7.32

# Pseudo-count added to each category's observed and expected positives and negatives; shrinks odds ratios towards 1.
_PRIOR_ROWS = 2


def _odds_ratios(bins: DataFrame, label_column: str, category_column: str) -> DataFrame:
    """Compute the smoothed ratio of observed odds to the odds predicted by ``chance`` for each category."""
    positives, negatives = (
        f"(sum(if({condition}, size, 0)) + {_PRIOR_ROWS})"
        for condition in (label_column, f"NOT {label_column}")
    )
    expected_positives, expected_negatives = (
        f"(sum(size * {p}) + {_PRIOR_ROWS})" for p in ("chance", "(1 - chance)")
    )
    ratio = clamp(
        f"{positives} / {negatives} * {expected_negatives} / {expected_positives}",
        0.01,
        100,
    )
    ratios = materialize(aggregate(bins, [category_column], ratio=ratio))
    return broadcast_or_prepare_skew_join(ratios, ratios.count(), category_column)


def _apply_odds_ratios(
    df: DataFrame, ratios: DataFrame, category_column: str
) -> DataFrame:
    """Multiply the odds of ``chance`` by the odds ratio of each row's category. Unseen categories use a ratio of 1."""
    numerator = "chance * coalesce(ratio, 1)"
    probability = clamp(f"{numerator} / ({numerator} + (1 - chance))", 1e-9, 1 - 1e-9)
    return with_column_exprs(
        df.join(ratios, category_column, "left"), chance=probability
    ).drop("ratio")


def _with_predicted_probability(
    df: DataFrame,
    label_column: str,
    numeric_features: Mapping[str, str],
    categorical_features: Sequence[str],
    bin_exprs: Sequence[str],
) -> DataFrame:
    """Add ``chance``, the probability that ``label_column`` is true, trained on the rows that are not ``held_out``.

    Fits a regression on ``numeric_features``, then adjusts it for each categorical feature in turn, using an odds ratio
    per category seen in training. Rows share a bin if their label, categories and floored ``bin_exprs`` are equal.
    """
    hash_columns = {
        f"_{name}_code": f"xxhash64({name})" for name in categorical_features
    }
    bin_columns = {f"_bin_{i}": f"floor({expr})" for i, expr in enumerate(bin_exprs)}
    features_df = with_column_exprs(df, **numeric_features, **hash_columns)
    means = {name: f"avg({name})" for name in numeric_features}
    train_df = with_column_exprs(features_df.filter("NOT held_out"), **bin_columns)
    bins = materialize(
        aggregate(
            train_df,
            [label_column, *hash_columns, *bin_columns],
            size="count(*)",
            **means,
        )
    )

    model = fit_classifier(
        bins, list(numeric_features), label_column, classes=2, weight="size"
    )
    bins, scored = (
        with_column_exprs(model.with_chances(table), chance="chances[1]")
        for table in (bins, features_df)
    )
    for column in hash_columns:
        ratios = _odds_ratios(bins, label_column, column)
        bins, scored = _apply_odds_ratios(bins, ratios, column), _apply_odds_ratios(
            scored, ratios, column
        )
    return scored


def expected_goals(shots: DataFrame, pitch: Pitch = STANDARD_PITCH) -> DataFrame:
    """Predict ``model_xg`` from distance, angle, situation and body part for every shot with coordinates."""
    located_shots = with_column_exprs(
        shots.filter("x_m IS NOT NULL AND y_m IS NOT NULL"),
        is_goal=f"({IS_GOAL}) IS TRUE",
        held_out=held_out("match_id"),
        depth=clamp(f"{pitch.length} - x_m", 0, pitch.length),
        aside=clamp(f"abs(y_m - {pitch.width / 2}D)", 0, pitch.width / 2),
    )
    post_offset = GOAL_WIDTH_METRES / 2
    numeric_features = {
        "distance": "(hypot(depth, aside) - 15) / 10",
        "wideness": "(aside - 6) / 10",
        "goal_mouth": f"atan2(aside + {post_offset}D, depth) - atan2(aside - {post_offset}D, depth) - 0.5D",
    }
    scored = _with_predicted_probability(
        located_shots,
        "is_goal",
        numeric_features,
        ["situation", "body_part"],
        ["depth / 2", "aside / 2"],
    )
    output_columns = ("situation", "body_part", "x_m", "y_m", "is_goal", "held_out")
    return project(
        scored, "shot_id", *APPEARANCE_KEY, *output_columns, model_xg="chance"
    )


def pass_completion(events: DataFrame, pitch: Pitch = STANDARD_PITCH) -> DataFrame:
    """Predict ``p_complete`` from length, direction, end location and type for every pass with complete coordinates."""
    passes = with_column_exprs(
        with_metres(events.filter(IS_PASS).dropna(subset=list(COORDINATES)), pitch),
        completed=SUCCEEDED,
        held_out=held_out("match_id"),
        length=clamp("distance_m", 0, pitch.length),
        gain=clamp("progression_x_m", -pitch.length, pitch.length),
        target=clamp("pass_end_coordinates_x", 0, 100),
        aside=clamp("abs(pass_end_coordinates_y - 50)", 0, 50),
    )
    numeric_features = {
        "range": "(length - 18) / 10",
        "long_range": "greatest(length - 30, 0D) / 10",
        "forward": "greatest(gain, 0D) / 10",
        "backward": "greatest(-gain, 0D) / 10",
        "height": "(target - 50) / 25",
        "final_third": "greatest(target - 67, 0D) / 10",
        "near_goal_line": "greatest(target - 83, 0D) / 10",
        "wideness": "(aside - 25) / 25",
    }
    categorical_features = ["event_action_type", "is_long_ball"]
    bin_exprs = ["length / 5", "gain / 10", "target / 10", "aside / 17"]
    scored = _with_predicted_probability(
        passes, "completed", numeric_features, categorical_features, bin_exprs
    )
    output_columns = (
        *categorical_features,
        *COORDINATES,
        "distance_m",
        "completed",
        "held_out",
    )
    return project(scored, *APPEARANCE_KEY, *output_columns, p_complete="chance")
