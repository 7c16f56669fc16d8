"""Exact arithmetic on integer monetary amounts, with no floating-point conversion."""

from decimal import Decimal


def percent_of(amount: str, percent: str | int | Decimal) -> str:
    """Return ``percent`` (up to two decimal places) of ``amount``, truncated toward zero.

    Divides before multiplying, so overflow occurs only if the result itself is out of range.
    """
    basis_points = f"CAST({percent} * 100 AS BIGINT)"
    return f"({amount} div 10000 * {basis_points} + {amount} % 10000 * {basis_points} div 10000)"


def total(amount: str, condition: str = "true") -> str:
    """Sum ``amount`` over the rows matching ``condition``, or return 0 if there are none."""
    return f"coalesce(sum(IF({condition}, {amount}, NULL)), 0)"


def truncated_mean(amount: str, over_clause: str = "") -> str:
    """Average the non-null amounts, truncating toward zero, or return null if there are none.

    The high and low 32 bits are summed separately. This is exact for up to 2**31 values and cheaper
    than decimal arithmetic, especially in sliding windows, which recompute the frame for every row.
    """
    high_sum = f"sum(shiftright(bigint({amount}), 32)) {over_clause}"
    low_sum = f"sum(bigint({amount}) & {2**32 - 1}) {over_clause}"
    combined_sum = f"CAST({high_sum} AS DECIMAL(20)) * {2**32} + {low_sum}"
    return f"(({combined_sum}) div nullif(count({amount}) {over_clause}, 0))"


def percentage(numerator: str, denominator: str) -> str:
    """Return the ratio as a percentage, rounded half up to two decimal places (1/32 gives 3.13)."""
    return f"CAST(({numerator} * 20000 + {denominator}) div (2 * {denominator}) * 0.01 AS DECIMAL(5, 2))"
