from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pytest

from halfspace.frames import aggregate
from halfspace.functions.numeric import (
    exact_round,
    exact_sum,
    per_90,
    percentage,
    round_half_away,
)
from tests.rows import make_df, values


@pytest.mark.parametrize(
    ("formula", "expected"),
    [
        (round_half_away("2.5D", 0), 3.0),
        (round_half_away("-2.5D", 0), -3.0),
        (round_half_away("0.49999999999999994D", 0), 0.0),
        (round_half_away("1.005D", 2), 1.0),
        (round_half_away("-0.0001D", 3), 0.0),
        (round_half_away("1e200", 3), 1e200 * 1e3 / 1e3),
        (round_half_away("double(NULL)", 3), None),
        (round_half_away(per_90("3", "400"), 2), 0.68),
        (exact_round("1.005D", 4, 2), 1.01),
        (exact_round("-0.00145D", 5, 4), -0.0015),
        (per_90("3", "0"), None),
        (percentage("1", "3"), 33.3),
        (percentage("0", "0"), None),
    ],
    ids=lambda value: "" if isinstance(value, str) else repr(value),
)
def test_numeric_expression_returns_expected_value(spark, formula, expected):
    assert repr(spark.sql(f"SELECT {formula}").first()[0]) == repr(expected)


def test_exact_sum_matches_decimal_sum_regardless_of_partitioning(spark):
    unscaled_values = np.random.default_rng(0).integers(-11186, 11186, size=(200, 30))
    df = make_df(
        spark,
        "key int, value double",
        [(key, int(n) / 1e5) for key, row in enumerate(unscaled_values) for n in row],
    )
    decimal_sums = [
        Decimal(int(total)).scaleb(-5) for total in unscaled_values.sum(axis=1)
    ]
    expected = [
        (key, float(s), float(s.quantize(Decimal("0.0001"), ROUND_HALF_UP)))
        for key, s in enumerate(decimal_sums)
    ]
    for num_partitions in (1, 7):
        agg_exprs = {"a": exact_sum("value", 5), "b": exact_sum("value", 5, 4)}
        sums_df = aggregate(df.repartition(num_partitions), ["key"], **agg_exprs)
        assert values(sums_df, "key", "a", "b") == expected
