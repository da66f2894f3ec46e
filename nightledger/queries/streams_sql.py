"""DuckDB SQL for the final output of the streaming jobs. Jobs equivalent to a batch query reuse that query's SQL."""

from __future__ import annotations

from nightledger.queries.ingestion_sql import STAGED_TRANSACTIONS
from nightledger.queries.warehouse_sql import TRANSACTION_DEDUP_ORDER

TRANSACTIONS_APPENDED_BY_FILE_DATE = rf"""
SELECT * EXCLUDE (file_name) FROM ({STAGED_TRANSACTIONS}) ANTI JOIN fact_transactions USING (trans_id)
WHERE trans_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY trans_id
    ORDER BY try_strptime(regexp_extract(file_name, '_(\d{{8}})\.[^._]*$', 1), '%d%m%Y') NULLS LAST,
             {TRANSACTION_DEDUP_ORDER})"""

ENTRIES_APPENDED_BY_FILE_DATE = """
SELECT passport_num, entry_dt FROM stg_blacklist ANTI JOIN fact_blacklist USING (passport_num)
WHERE passport_num IS NOT NULL
QUALIFY 1 = row_number() OVER (PARTITION BY passport_num ORDER BY update_dt, entry_dt NULLS LAST)"""

REJECT_SPIKES = """
SELECT terminal, window_start, count(*) AS transactions, count(*) FILTER (oper_result = 'reject') AS rejects,
       coalesce(sum(amt) FILTER (oper_result = 'reject'), 0)::DECIMAL(28, 2) AS rejected_amt
FROM (
    SELECT *, time_bucket(INTERVAL 10 MINUTE, trans_date) - to_minutes(unnest([0, 10])) AS window_start
    FROM fact_transactions WHERE terminal IS NOT NULL AND trans_date IS NOT NULL)
GROUP BY terminal, window_start
HAVING rejects >= 3 AND 2 * rejects >= transactions"""
