"""Helpers for ratios of counts: safe division, exact comparison, exact rounding and formatting."""

from __future__ import annotations

from fractions import Fraction


def as_fraction(value: float) -> Fraction:
    """Convert a float to a fraction via its decimal form: 0.6 becomes 3/5, not its binary approximation."""
    return Fraction(str(value))


def to_wide_decimal(count: str) -> str:
    """Cast a count to ``decimal(38, 0)`` so that products of counts cannot overflow."""
    return f"cast({count} AS decimal(38, 0))"


def total(value: str) -> str:
    """Sum ``value``, returning 0 for empty or all-null input."""
    return f"coalesce(sum({value}), 0)"


def ratio_or_zero(numerator: str, denominator: str) -> str:
    """Return ``numerator / denominator``, or 0 if the result is undefined."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def compare_ratio(
    numerator: str, denominator: str, operator: str, threshold: float
) -> str:
    """Compare a ratio of counts with ``threshold``, using integer arithmetic to avoid rounding errors."""
    bound = as_fraction(threshold)
    return f"({to_wide_decimal(numerator)} * {bound.denominator} {operator} {to_wide_decimal(denominator)} * {bound.numerator})"


def round_ratio(numerator: str, denominator: str, decimals: int) -> str:
    """Round the exact ratio of two non-negative integers to ``decimals`` places, half to even."""
    scaled = f"({to_wide_decimal(numerator)} * {10**decimals})"
    divisor = to_wide_decimal(denominator)
    floor = f"({scaled} div {divisor})"
    # Adding the floor's parity rounds a tie up only when the floor is odd.
    return f"(({floor} + int({scaled} % {divisor} * 2 + {floor} % 2 > {divisor})) / {10**decimals})"


def format_fixed(value: str, decimals: int) -> str:
    """Format ``value`` with exactly ``decimals`` places, rounding half to even: 2.2 becomes '2.20'."""
    return f"string(cast(bround({value}, {decimals}) AS decimal(30, {decimals})))"


def to_percent(ratio: str, decimals: int) -> str:
    """Convert a ratio to a decimal percentage, rounding half to even.

    The ratio is rounded before scaling, because multiplying a double by 100 can change how a tie rounds.
    """
    rounded = f"cast(bround({ratio}, {decimals + 2}) AS decimal(12, {decimals + 2}))"
    return f"cast({rounded} * 100 AS decimal(12, {decimals}))"


def format_percent(ratio: str, decimals: int) -> str:
    """Format a ratio as a percentage string: 1/16 with one decimal place is '6.2%'."""
    return f"concat({to_percent(ratio, decimals)}, '%')"
