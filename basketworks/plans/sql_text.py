"""Helpers that write DuckDB SQL fragments for the reference queries."""

from __future__ import annotations

# Java's (?U)\s written as an RE2 class: ASCII white space, NEL and every Unicode separator.
UNICODE_SPACE_CLASS = r"[\t\n\v\f\r \x{85}\pZ]"


def ratio(num: str, den: str, places: int = 6, precision: int = 18) -> str:
    """num / den rounded half up to ``places`` decimals, exactly, as DECIMAL(precision, places)."""
    scale = 10**places
    q = f"((2 * CAST({num} AS HUGEINT) * {scale} + CAST({den} AS HUGEINT)) // (2 * CAST({den} AS HUGEINT)))"
    step = f"CAST(1 AS DECIMAL({places + 1},{places})) / {scale}" if places else "1"
    value = f"CAST({q} AS DECIMAL(18,0)) * CAST({step} AS DECIMAL({places + 1},{places}))" if places else f"CAST({q} AS DECIMAL(18,0))"
    return f"CASE WHEN CAST({den} AS HUGEINT) <> 0 THEN CAST({value} AS DECIMAL({precision},{places})) END"


def percent(part: str, whole: str, places: int, precision: int = 5) -> str:
    return ratio(f"(CAST({part} AS HUGEINT) * 100)", whole, places, precision)


def active(status: str) -> str:
    return f"coalesce(length(trim({status}, ' ')) > 3, false)"
