"""Strict number parsing and overflow-safe integer arithmetic."""

from __future__ import annotations

_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def integer_sql(text: str) -> str:
    """Parse a 64-bit integer from an optional sign and ASCII digits; anything else is null.

    A plain cast would also accept surrounding whitespace.
    """
    return f"CASE WHEN {text} RLIKE r'{_INTEGER_PATTERN}' THEN try_cast({text} AS BIGINT) END"


def decimal_sql(text: str) -> str:
    """Parse a finite decimal number with an optional sign and exponent as a double; anything else is null."""
    number = f"try_cast({text} AS DOUBLE)"
    return f"CASE WHEN {text} RLIKE r'{_DECIMAL_PATTERN}' AND abs({number}) < DOUBLE('Infinity') THEN {number} END"


def floor_div_sql(value: str, divisor: int) -> str:
    """Floor-divide an integer by a positive `divisor` without 64-bit overflow."""
    return f"(({value}) div {divisor} - IF(({value}) % {divisor} < 0, 1, 0))"
