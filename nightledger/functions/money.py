"""Expressions for monetary amounts. Amounts are always decimals and are never converted to floating point."""

from __future__ import annotations


def parse_amount(value: str) -> str:
    """Parse an amount with a decimal comma or point and round it to cents. Malformed input yields null."""
    well_formed = f"{value} RLIKE '^-?[0-9]{{1,15}}([.,][0-9]+)?$'"
    return f"if({well_formed}, try_cast(replace({value}, ',', '.') AS DECIMAL(18, 2)), NULL)"


def total(amount: str, where: str | None = None) -> str:
    """Sum ``amount`` over the rows matching ``where``, defaulting to zero if there are no non-null values."""
    filtered_amount = f"if({where}, {amount}, NULL)" if where else amount
    return f"CAST(coalesce(sum({filtered_amount}), 0) AS DECIMAL(28, 2))"
