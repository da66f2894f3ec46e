"""Python values as SQL literals. Times stay zoneless, whatever the session's time zone."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime, timedelta

Value = str | int | date | timedelta


def literal(value: Value) -> str:
    """SQL that evaluates to ``value``."""
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ'{value.isoformat(' ')}'"
    if isinstance(value, date):
        return f"DATE'{value.isoformat()}'"
    if isinstance(value, timedelta):
        return f"INTERVAL '{value.total_seconds():.6f}' SECOND"
    if isinstance(value, str):
        escaped = value.replace("\\", "\\\\").replace("'", "\\'")
        return f"'{escaped}'"
    return f"{value:d}L"


def is_in(expression: str, values: Iterable[Value]) -> str:
    """SQL for a membership test, which no row passes if ``values`` is empty."""
    listed = ", ".join(map(literal, values))
    return f"{expression} IN ({listed})" if listed else "false"
