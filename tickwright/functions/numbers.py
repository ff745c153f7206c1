"""NaN and infinity handling, and aggregates that are exact in edge cases."""

from __future__ import annotations

from collections.abc import Sequence


def is_finite(value: str) -> str:
    """Return true for a finite number, false for NaN and infinities, and null for null."""
    # Spark orders NaN above infinity, so one comparison rules out both.
    return f"(abs({value}) < double('inf'))"


def finite_or_null(value: str) -> str:
    """Replace NaN and infinities with null."""
    return f"IF({is_finite(value)}, {value}, NULL)"


def nan_to_null(value: str) -> str:
    """Replace NaN with null, preserving infinities."""
    return f"nanvl({value}, NULL)"


def total(terms: Sequence[str]) -> str:
    """Sum expressions pairwise to keep the expression tree shallow."""
    if len(terms) == 1:
        return terms[0]
    middle = len(terms) // 2
    return f"({total(terms[:middle])} + {total(terms[middle:])})"


def sample_std(value: str) -> str:
    """Return the sample standard deviation: null for fewer than two values, 0 if all are equal."""
    # Merging partial aggregates can introduce floating-point error where the exact result is 0.
    return f"IF(count({value}) > 1 AND min({value}) = max({value}), 0D, stddev_samp({value}))"


def population_std(value: str) -> str:
    """Return the population standard deviation, exactly 0 if all values are equal."""
    return f"IF(min({value}) = max({value}), 0D, stddev_pop({value}))"


def to_significant_digits(value: str, digits: int = 12) -> str:
    """Round to ``digits`` significant digits so that summation order cannot break a tie."""
    return f"try_cast(format_string('%.{digits - 1}e', double({value})) AS DOUBLE)"
