"""DuckDB SQL equivalents of the load queries, used to validate the Spark jobs.

Plain SQL cannot read Excel workbooks, so the terminal and blacklist queries read from the
staging tables ``stg_terminals`` and ``stg_blacklist``.
"""

from __future__ import annotations

from nightledger.queries.ingestion_sql import (
    STAGED_TRANSACTIONS,
    changed_rows_sql,
    cleaned_source_sql,
)
from nightledger.schemas import ACCOUNTS, CARDS, CLIENTS, TERMINALS, Dimension

OPEN_END = "TIMESTAMP '2999-12-31'"
TIME_FORMAT = "'%Y-%m-%d %H:%M:%S'"
TRANSACTION_DEDUP_ORDER = ", ".join(
    f"{column} NULLS LAST"
    for column in (
        "trans_date",
        "card_num",
        "oper_type",
        "amt",
        "oper_result",
        "terminal",
    )
)


def _tiebreak_order_sql(dimension: Dimension) -> str:
    return ", ".join(
        f"{column} DESC NULLS LAST" for column in ["deleted_flg", *dimension.attributes]
    )


def _versions_sql(dimension: Dimension, events_table: str) -> str:
    window = f"OVER (PARTITION BY {dimension.key} ORDER BY effective_from)"
    tracked_exprs = map(dimension.comparable, ["deleted_flg", *dimension.attributes])
    has_changed = " OR ".join(
        f"{expr} IS DISTINCT FROM lag({expr}) {window}" for expr in tracked_exprs
    )
    effective_to = (
        f"coalesce(lead(effective_from) {window} - INTERVAL 1 SECOND, {OPEN_END})"
    )
    return f"""
SELECT {", ".join(dimension.columns)}, effective_from, strftime({effective_to}, {TIME_FORMAT}) AS effective_to, deleted_flg
FROM (SELECT * FROM {events_table} QUALIFY {has_changed})"""


def _merge_history_sql(dimension: Dimension, staged: str, deletions: str) -> str:
    key = dimension.key
    columns = ", ".join(dimension.columns)
    is_open = f"effective_to = {OPEN_END} AND {key} IS NOT NULL AND effective_from IS NOT NULL"
    return f"""
WITH staged AS ({staged}),
open_versions AS (SELECT * FROM {dimension.history_table} WHERE {is_open}),
events AS (
    SELECT * EXCLUDE (is_staged) FROM (
        SELECT {columns}, effective_from, deleted_flg, false AS is_staged FROM open_versions
        UNION ALL
        SELECT {columns}, update_dt, false, true FROM staged s
        WHERE {key} IS NOT NULL
          AND NOT EXISTS (FROM open_versions o WHERE o.{key} = s.{key} AND o.effective_from > s.update_dt))
    QUALIFY 1 = row_number() OVER (
        PARTITION BY {key}, effective_from ORDER BY is_staged DESC, {_tiebreak_order_sql(dimension)})),
deletions AS ({deletions}),
all_events AS (
    SELECT * FROM events ANTI JOIN deletions USING ({key}, effective_from) UNION ALL BY NAME SELECT * FROM deletions)
{_versions_sql(dimension, "all_events")}
UNION ALL
SELECT * REPLACE (strftime(effective_to, {TIME_FORMAT}) AS effective_to)
FROM {dimension.history_table} WHERE ({is_open}) IS NOT TRUE"""


def merge_source_sql(dimension: Dimension) -> str:
    batch_end = (
        "(SELECT coalesce(max(update_dt), TIMESTAMP '2024-03-01 23:59:00') FROM staged)"
    )
    deletions = f"""
SELECT * REPLACE (greatest(effective_from, {batch_end}) AS effective_from, true AS deleted_flg)
FROM (SELECT * FROM events QUALIFY effective_from = max(effective_from) OVER (PARTITION BY {dimension.key})) latest
ANTI JOIN ({cleaned_source_sql(dimension)}) USING ({dimension.key})
WHERE NOT latest.deleted_flg"""
    return _merge_history_sql(dimension, changed_rows_sql(dimension), deletions)


MERGED_CLIENTS = merge_source_sql(CLIENTS)
MERGED_ACCOUNTS = merge_source_sql(ACCOUNTS)
MERGED_CARDS = merge_source_sql(CARDS)

_MISSING_FROM_SNAPSHOTS = """
SELECT e.* REPLACE (taken AS effective_from, true AS deleted_flg)
FROM (SELECT DISTINCT update_dt AS taken FROM staged) JOIN events e ON e.effective_from <= taken
WHERE NOT EXISTS (FROM staged s WHERE s.terminal_id = e.terminal_id AND s.update_dt = taken)
  AND NOT EXISTS (FROM open_versions o WHERE o.terminal_id = e.terminal_id AND o.effective_from > taken)
QUALIFY e.effective_from = max(e.effective_from) OVER (PARTITION BY e.terminal_id, taken)"""

MERGED_TERMINALS = _merge_history_sql(
    TERMINALS, "SELECT * FROM stg_terminals", _MISSING_FROM_SNAPSHOTS
)

REPAIRED_CLIENTS = f"""
WITH events AS (
    SELECT * FROM clients_hist
    WHERE client_id IS NOT NULL AND effective_from IS NOT NULL AND (effective_to < effective_from) IS NOT TRUE
    QUALIFY 1 = row_number() OVER (PARTITION BY client_id, effective_from ORDER BY {_tiebreak_order_sql(CLIENTS)}))
{_versions_sql(CLIENTS, "events")}"""

LOADED_TRANSACTIONS = f"""
SELECT * FROM fact_transactions
UNION ALL
SELECT * EXCLUDE (file_name) FROM ({STAGED_TRANSACTIONS}) ANTI JOIN fact_transactions USING (trans_id)
WHERE trans_id IS NOT NULL
QUALIFY 1 = row_number() OVER (PARTITION BY trans_id ORDER BY {TRANSACTION_DEDUP_ORDER})"""

NEW_BLACKLIST_ENTRIES = """
SELECT passport_num, min(entry_dt) AS entry_dt
FROM stg_blacklist ANTI JOIN fact_blacklist USING (passport_num)
WHERE passport_num IS NOT NULL
GROUP BY ALL"""

LOADED_BLACKLIST = f"SELECT * FROM fact_blacklist UNION ALL {NEW_BLACKLIST_ENTRIES}"

REBUILT_DAYS = f"""
SELECT trans_date::DATE AS trans_day,
       count(*) FILTER (place = 1) AS kept_rows,
       count(*) FILTER (place > 1) AS duplicate_rows,
       count(*) FILTER (place IS NULL) AS no_id_rows,
       coalesce(sum(amt) FILTER (place = 1), 0)::DECIMAL(28, 2) AS kept_amt
FROM (
    SELECT *, if(trans_id IS NULL, NULL, row_number() OVER (PARTITION BY trans_id ORDER BY {TRANSACTION_DEDUP_ORDER})) AS place
    FROM fact_transactions)
GROUP BY ALL"""
