"""Parsing and arithmetic for ``TIMESTAMP_NTZ`` values, independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta

from nightledger.functions.literals import literal

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
DAY = timedelta(days=1)

_MIN_TIMESTAMP = literal(datetime.min)
_MAX_TIMESTAMP = literal(datetime.max.replace(microsecond=0))
_ROUNDS_INTO_YEAR_10000 = "9999-12-31 23:59:59[.][5-9]"
_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = "[0-9]{2}:[0-9]{2}:[0-9]{2}"
_EXCEL_EPOCH = datetime(1899, 12, 30)


def start_of_day(day: date) -> datetime:
    """Return midnight at the start of ``day``."""
    return datetime.combine(day, time())


def period_number(timestamp: str, duration: timedelta) -> str:
    """Return the index of the fixed-length period containing ``timestamp``.

    Periods are aligned to midnight if ``duration`` divides a day evenly.
    """
    return f"(({timestamp} - {_MIN_TIMESTAMP}) div {literal(duration)})"


def period_start(timestamp: str, duration: timedelta) -> str:
    """Truncate ``timestamp`` to the start of its period of length ``duration``."""
    return f"({_MIN_TIMESTAMP} + {literal(duration)} * {period_number(timestamp, duration)})"


def round_to_second(timestamp: str) -> str:
    """Round half up to the nearest second, capped at the last second of the year 9999."""
    return period_start(
        f"if({timestamp} > {_MAX_TIMESTAMP}, {_MAX_TIMESTAMP}, {timestamp} + {literal(SECOND / 2)})",
        SECOND,
    )


def parse_timestamp(value: str) -> str:
    """Parse ``yyyy-MM-dd HH:mm:ss``, rounding any fraction to the nearest second. Invalid input yields null."""
    well_formed = f"{value} RLIKE '^(?!{_ROUNDS_INTO_YEAR_10000}){_DATE_PATTERN} {_TIME_PATTERN}([.][0-9]+)?$'"
    return f"if({well_formed}, {round_to_second(f'try_cast({value} AS TIMESTAMP_NTZ)')}, NULL)"


def parse_day_or_timestamp(value: str) -> str:
    """Parse ``yyyy-MM-dd`` with an optional ``HH:mm:ss`` as a timestamp. Invalid input yields null."""
    return f"if({value} RLIKE '^{_DATE_PATTERN}( {_TIME_PATTERN})?$', try_cast({value} AS TIMESTAMP_NTZ), NULL)"


def parse_date_serial(value: str) -> str:
    """Parse an Excel serial date (days since 1899-12-30) to the nearest second; null outside the years 1 to 9999."""
    seconds = f"CAST(round(try_cast({value} AS DECIMAL(30, 22)) * 86400) AS BIGINT)"
    min_seconds, max_seconds = (
        (limit - _EXCEL_EPOCH) // SECOND for limit in (datetime.min, datetime.max)
    )
    timestamp = f"{literal(_EXCEL_EPOCH)} + {literal(SECOND)} * {seconds}"
    return f"if({seconds} BETWEEN {min_seconds} AND {max_seconds}, {timestamp}, NULL)"


def file_date(file_name: str) -> str:
    """Parse the ``_DDMMYYYY`` suffix before the file extension as a midnight timestamp; null if missing or invalid."""
    date_suffix = f"regexp_extract({file_name}, '_([0-9]{{8}})([.][^._]*)?$', 1)"
    return parse_day_or_timestamp(
        f"regexp_replace({date_suffix}, '(..)(..)(....)', '$3-$2-$1')"
    )


def format_timestamp(timestamp: str) -> str:
    """Format as ``yyyy-MM-dd HH:mm:ss`` for consumers like pandas, whose timestamps cannot represent the year 2999."""
    return f"substring_index(CAST({timestamp} AS STRING), '.', 1)"
