"""DuckDB reference SQL for the audit queries, used to validate the Spark jobs."""

from __future__ import annotations

from nightledger.queries.fraud_sql import MART
from nightledger.queries.ingestion_sql import (
    STAGED_TRANSACTIONS,
    cleaned_source_sql,
    watermark_sql,
)
from nightledger.queries.warehouse_sql import (
    MERGED_TERMINALS,
    OPEN_END,
    merge_source_sql,
)
from nightledger.schemas import (
    CLIENTS,
    DIMENSIONS,
    SOURCE_DIMENSIONS,
    TERMINALS,
    TRANSACTION_SCHEMA,
    Dimension,
)


def _versions_sql(dimension: Dimension, table: str) -> str:
    return f"""
SELECT '{dimension.history_table}' AS history, {dimension.key} AS business_key, effective_from,
       effective_to::TIMESTAMP AS effective_to, deleted_flg
FROM {table}"""


_STORED_VERSIONS = " UNION ALL ".join(
    _versions_sql(dimension, dimension.history_table) for dimension in DIMENSIONS
)
_MERGED_VERSIONS = " UNION ALL ".join(
    _versions_sql(
        dimension,
        f"({MERGED_TERMINALS if dimension is TERMINALS else merge_source_sql(dimension)})",
    )
    for dimension in DIMENSIONS
)

INTEGRITY_VIOLATIONS = f"""
WITH versions AS MATERIALIZED (SELECT *, row_number() OVER () AS id FROM ({_STORED_VERSIONS})),
keyed AS (SELECT * FROM versions WHERE business_key IS NOT NULL),
sound AS (SELECT * FROM keyed WHERE effective_from <= effective_to),
problems AS (
    SELECT history, business_key, 'null_key' AS problem FROM versions WHERE business_key IS NULL
    UNION SELECT history, business_key, 'null_bound' FROM keyed WHERE effective_from IS NULL OR effective_to IS NULL
    UNION SELECT history, business_key, 'inverted' FROM keyed WHERE effective_to < effective_from
    UNION SELECT history, business_key, 'no_open' FROM keyed
          GROUP BY ALL HAVING count(*) FILTER (effective_to = {OPEN_END}) = 0
    UNION SELECT history, business_key, 'several_open' FROM keyed
          GROUP BY ALL HAVING count(*) FILTER (effective_to = {OPEN_END}) > 1
    UNION SELECT history, business_key, 'overlap' FROM sound a JOIN sound b USING (history, business_key)
          WHERE a.id <> b.id AND a.effective_from <= b.effective_to AND b.effective_from <= a.effective_to
    UNION SELECT history, business_key, 'gap' FROM sound a JOIN sound b USING (history, business_key)
          WHERE b.effective_from < a.effective_from
          GROUP BY history, business_key, a.effective_from
          HAVING a.effective_from > max(b.effective_to) + INTERVAL 1 SECOND)
SELECT p.history, p.business_key, problem, count(*) AS versions
FROM problems p JOIN versions v ON v.history = p.history AND v.business_key IS NOT DISTINCT FROM p.business_key
GROUP BY ALL"""

DIMENSION_CHANGES = f"""
WITH merged AS MATERIALIZED ({_MERGED_VERSIONS})
SELECT history, business_key, effective_from AS changed_at,
       CASE WHEN deleted_flg THEN 'delete'
            WHEN NOT EXISTS (FROM merged o WHERE o.history = m.history AND o.business_key = m.business_key
                             AND o.effective_from < m.effective_from) THEN 'insert'
            WHEN EXISTS (FROM merged o WHERE o.history = m.history AND o.business_key = m.business_key
                         AND o.deleted_flg AND o.effective_to = m.effective_from - INTERVAL 1 SECOND) THEN 'restore'
            ELSE 'update' END AS action
FROM merged m ANTI JOIN ({_STORED_VERSIONS}) USING (history, business_key, effective_from)
WHERE business_key IS NOT NULL AND effective_from IS NOT NULL"""

_TRACKED_COLUMNS = [*CLIENTS.attributes, "deleted_flg"]
CLIENT_ATTRIBUTE_CHANGES = f"""
WITH ordered AS MATERIALIZED (
    SELECT *, row_number() OVER (
        PARTITION BY client_id
        ORDER BY effective_from, effective_to NULLS FIRST, {", ".join(f"{name} NULLS FIRST" for name in _TRACKED_COLUMNS)}
    ) AS place
    FROM clients_hist WHERE client_id IS NOT NULL AND effective_from IS NOT NULL)
""" + " UNION ALL ".join(
    f"""SELECT n.client_id, n.effective_from AS changed_at, '{name}' AS attribute,
               o.{name}::VARCHAR AS old_value, n.{name}::VARCHAR AS new_value
        FROM ordered n JOIN ordered o ON o.client_id = n.client_id AND o.place = n.place - 1
        WHERE {CLIENTS.comparable(name, f"o.{name}")} IS DISTINCT FROM {CLIENTS.comparable(name, f"n.{name}")}"""
    for name in _TRACKED_COLUMNS
)

DAILY_KEY_COUNTS = " UNION ALL ".join(
    f"""SELECT census_day, '{dimension.history_table}' AS history,
               count(DISTINCT {dimension.key}) FILTER (
                   NOT deleted_flg AND census_day + TIME '23:59:59' BETWEEN effective_from AND effective_to
               ) AS live_keys,
               count(DISTINCT {dimension.key}) FILTER (NOT deleted_flg AND first_day = census_day) AS changed_keys,
               count(DISTINCT {dimension.key}) FILTER (deleted_flg AND first_day = census_day) AS deleted_keys
        FROM (SELECT DISTINCT trans_date::DATE AS census_day FROM fact_transactions WHERE trans_date IS NOT NULL)
        LEFT JOIN (SELECT *, effective_from::DATE AS first_day FROM {dimension.history_table})
        ON first_day <= census_day
        GROUP BY census_day""" for dimension in DIMENSIONS
)


def _source_mismatches_sql(dimension: Dimension) -> str:
    attributes_match = " AND ".join(
        f"{dimension.comparable(name, f's.{name}')} IS NOT DISTINCT FROM {dimension.comparable(name, f'v.{name}')}"
        for name in dimension.attributes
    )
    return f"""
SELECT '{dimension.history_table}' AS history, s.{dimension.key} AS business_key,
       if(count(v.{dimension.key}) = 0, 'missing', 'different') AS problem, max(changed_at) AS source_dt
FROM ({cleaned_source_sql(dimension)}) s
LEFT JOIN ({merge_source_sql(dimension)}) v
  ON v.{dimension.key} = s.{dimension.key} AND v.effective_to = '2999-12-31 00:00:00' AND NOT v.deleted_flg
WHERE s.{dimension.key} IS NOT NULL
GROUP BY s.{dimension.key}
HAVING count(v.{dimension.key}) FILTER ({attributes_match}) = 0"""


SOURCE_MISMATCHES = " UNION ALL ".join(map(_source_mismatches_sql, SOURCE_DIMENSIONS))


def _reference_check_sql(
    reference_name: str, foreign_key: str, history_table: str, key: str
) -> str:
    key_lookup_sql = f"FROM {history_table} h WHERE h.{key} = m.{foreign_key}"
    as_of_lookup_sql = (
        f"{key_lookup_sql} AND m.trans_date BETWEEN h.effective_from AND h.effective_to"
    )
    return f"""
SELECT trans_date::DATE AS trans_day, '{reference_name}' AS link, {foreign_key} AS key, amt,
       CASE WHEN {foreign_key} IS NULL THEN 'no_key'
            WHEN NOT EXISTS ({key_lookup_sql}) THEN 'unknown'
            WHEN NOT EXISTS ({as_of_lookup_sql}) THEN 'no_version'
            WHEN NOT EXISTS ({as_of_lookup_sql} AND NOT h.deleted_flg) THEN 'deleted' END AS reason
FROM mart m"""


UNRESOLVED_REFERENCES = f"""
WITH mart AS MATERIALIZED ({MART})
SELECT trans_day, link, reason, count(*) AS transactions, count(DISTINCT key) AS distinct_keys,
       coalesce(sum(amt), 0)::DECIMAL(28, 2) AS total_amt
FROM ({_reference_check_sql("card", "card_num", "cards_hist", "card_num")}
      UNION ALL {_reference_check_sql("terminal", "terminal", "terminals_hist", "terminal_id")}
      UNION ALL {_reference_check_sql("account", "account", "accounts_hist", "account")}
      UNION ALL {_reference_check_sql("client", "client", "clients_hist", "client_id")})
WHERE reason IS NOT NULL
GROUP BY ALL"""

_SAME_ROW = " AND ".join(
    f"f.{name} IS NOT DISTINCT FROM s.{name}"
    for name in TRANSACTION_SCHEMA.fieldNames()
)
ARRIVALS_PER_FILE = f"""
SELECT file_name, count(*) AS staged_rows,
       count(*) FILTER (trans_id IS NULL) AS no_id_rows,
       count(trans_id) FILTER (NOT id_stored) AS new_rows,
       count(trans_id) FILTER (row_stored) AS resent_rows,
       count(trans_id) FILTER (id_stored AND NOT row_stored) AS conflicting_rows,
       count(trans_id) FILTER (NOT id_stored AND trans_date::DATE <= {watermark_sql("fact_transactions")}::DATE) AS late_rows
FROM (
    SELECT *, EXISTS (FROM fact_transactions f WHERE f.trans_id = s.trans_id) AS id_stored,
              EXISTS (FROM fact_transactions f WHERE {_SAME_ROW}) AS row_stored
    FROM ({STAGED_TRANSACTIONS}) s)
GROUP BY file_name"""
