"""Deterministic rounding and summation, independent of how rows are partitioned.

Most measures have a fixed number of decimal places. They are stored as doubles but summed in fixed point, as scaled
integer values. This is as exact as a decimal sum and as fast as a floating-point sum.
"""

import math

# Adding exactly 0.5 would round the largest double below 0.5 up to 1.
_ALMOST_HALF = math.nextafter(0.5, 0)


def _round_to_integer(value: str) -> str:
    """Round to the nearest integer, half away from zero. A double that overflows the cast is already integral."""
    return f"coalesce(try_cast({value} + signum({value}) * {_ALMOST_HALF}D AS BIGINT), {value})"


def round_half_away(value: str, places: int) -> str:
    """Scale a double by ``10 ** places``, round half away from zero and scale back.

    Spark's ``round`` uses the decimal string representation instead: it is slower and rounds 3 / 400 * 90 to 0.67, not 0.68.
    """
    return f"({_round_to_integer(f'({value}) * 1e{places}')} / 1e{places})"


def to_fixed_point(value: str, places: int) -> str:
    """Convert a value with ``places`` decimals to fixed point by scaling it to an integer value."""
    return f"rint(({value}) * 1e{places})"


def from_fixed_point(scaled_value: str, places: int) -> str:
    """Invert :func:`to_fixed_point`. Adding zero normalizes -0.0 to 0.0."""
    return f"(({scaled_value}) / 1e{places} + 0D)"


def snap_to_decimal(value: str, places: int) -> str:
    """Remove the floating-point error from a result that is known to have ``places`` decimals."""
    return from_fixed_point(to_fixed_point(value, places), places)


def _round_fixed_point(scaled_value: str, places: int, to_places: int) -> str:
    return f"({_round_to_integer(f'{scaled_value} / 1e{places - to_places}')} / 1e{to_places})"


def exact_round(value: str, places: int, to_places: int) -> str:
    """Round a value from ``places`` to ``to_places`` decimals with exact decimal semantics, half away from zero."""
    return _round_fixed_point(to_fixed_point(value, places), places, to_places)


def exact_sum(value: str, places: int, to_places: int | None = None) -> str:
    """Sum values with ``places`` decimals exactly, optionally rounding to ``to_places``. An empty sum is 0."""
    return sum_fixed_point(to_fixed_point(value, places), places, to_places)


def sum_fixed_point(
    scaled_value: str, places: int, to_places: int | None = None
) -> str:
    """Compute :func:`exact_sum` over values that are already in fixed point."""
    total = f"coalesce(sum({scaled_value}), 0D)"
    return (
        from_fixed_point(total, places)
        if to_places is None
        else _round_fixed_point(total, places, to_places)
    )


def feed_sum_parts(
    value: str, condition: str = "true", minus: str | None = None
) -> tuple[str, str]:
    """Split a feed value of any precision, less ``minus``, into decimal and overflow terms, both 0 unless ``condition`` holds.

    The decimal term makes the sum independent of row order. The overflow term holds, as doubles, values that are too
    large for the decimal term, and is 0 for any realistic feed.
    """
    decimal_template = "if(abs({0}) < 1e6, CAST({0} AS DECIMAL(36, 18)), 0)"
    overflow_template = "if(abs({0}) < 1e6, 0D, {0})"
    terms = (
        " - ".join(template.format(term) for term in (value, minus) if term)
        for template in (decimal_template, overflow_template)
    )
    return tuple(f"if({condition}, {term}, 0)" for term in terms)


def feed_sum(
    value: str,
    condition: str = "true",
    minus: str | None = None,
    places: int | None = None,
) -> str:
    """Sum feed values into a double, optionally rounding the decimal part exactly to ``places``."""
    return sum_of_parts(*feed_sum_parts(value, condition, minus), places)


def sum_of_parts(
    decimal_term: str, overflow_term: str, places: int | None = None
) -> str:
    """Compute :func:`feed_sum` over values that are already split into decimal and overflow terms."""
    total = f"sum({decimal_term})"
    return f"(double({total if places is None else f'round({total}, {places})'}) + sum({overflow_term}))"


def feed_subtotal(value: str, condition: str = "true", minus: str | None = None) -> str:
    """Aggregate feed values into a struct of decimal and overflow partial sums, to be merged by :func:`feed_total`."""
    return "named_struct('exact', sum({}), 'outsized', sum({}))".format(
        *feed_sum_parts(value, condition, minus)
    )


def feed_total(subtotal: str, over: str = "") -> str:
    """Sum subtotals into a double, as an aggregate or, if ``over`` is given, as a window function."""
    return f"(double(sum({subtotal}.exact) {over}) + sum({subtotal}.outsized) {over})"


def percentage(numerator: str, denominator: str) -> str:
    """Compute a percentage rounded to one decimal place, or null if ``denominator`` is zero."""
    return round_half_away(f"try_divide({numerator} * 100D, {denominator})", 1)


def per_90(total: str, minutes: str = "total_minutes") -> str:
    """Compute the unrounded rate per 90 minutes, or null if ``minutes`` is zero or null."""
    return f"(try_divide({total}, {minutes}) * 90)"
