"""Expressions for cleaning, splitting and concatenating strings."""

from __future__ import annotations

from pyspark.sql.types import StringType, StructType

from nightledger.functions.literals import literal

# Unicode whitespace plus the separators U+001C to U+001F. The highest such code point is U+3000.
WHITE_SPACE = "".join(
    character for character in map(chr, range(0x3001)) if character.isspace()
)

# Possessive quantifiers avoid backtracking and stack overflows on very long fields.
_QUOTED_CONTENT_PATTERN = '(?:[^"]++|"")*+'


def strip(value: str) -> str:
    """Remove leading and trailing whitespace. Plain ``trim`` removes only the ASCII space."""
    return f"btrim({value}, {literal(WHITE_SPACE)})"


def strip_string_columns(schema: StructType) -> list[str]:
    """Return select expressions for all columns of ``schema``, with string columns stripped.

    String columns are cast first because a source may store them as numbers.
    """
    string_columns = {
        field.name for field in schema if isinstance(field.dataType, StringType)
    }
    return [
        f"{strip(f'string({name})')} AS {name}" if name in string_columns else name
        for name in schema.fieldNames()
    ]


def at_most(value: str, characters: int) -> str:
    """Return the string if its length is at most ``characters``, otherwise null."""
    return f"if(length({value}) <= {characters}, {value}, NULL)"


def full_name() -> str:
    """Concatenate last name, first name and patronymic. Null parts are treated as empty and the spaces are kept."""
    return "concat_ws('', last_name, ' ', first_name, ' ', patronymic)"


def split_fields(line: str) -> str:
    """Split a line of ``;``-delimited, optionally quoted fields into an array. Empty fields become null.

    Unlike ``from_csv``, this preserves the field count, so an extra empty field can be detected.
    """
    quote_aware_split = f"""regexp_extract_all(concat({line}, ';'), '((?:"{_QUOTED_CONTENT_PATTERN}")?+[^;]*+);', 1)"""
    fields = f"""if(contains({line}, '"'), {quote_aware_split}, split({line}, ';'))"""
    unquoted = f"""replace(regexp_replace(field, '^"({_QUOTED_CONTENT_PATTERN})"', '$1'), '""', '"')"""
    return f"""transform({fields}, field -> CASE
        WHEN field IN ('', '""') THEN NULL
        WHEN startswith(field, '"') THEN {unquoted}
        ELSE field END)"""
