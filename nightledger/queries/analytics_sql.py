"""DuckDB reference SQL for the analytical queries, used to validate the Spark jobs."""

from __future__ import annotations

from nightledger.queries.ingestion_sql import watermark_sql
from nightledger.queries.warehouse_sql import OPEN_END, TIME_FORMAT

_IS_ACTIVE = f"effective_to = {OPEN_END} AND NOT deleted_flg"

CURRENT_HOLDERS = f"""
SELECT k.card_num, k.account, a.valid_to, a.client, concat(c.last_name, ' ', c.first_name, ' ', c.patronymic) AS fio,
       c.passport_num, c.passport_valid_to, c.phone,
       EXISTS (FROM fact_blacklist b WHERE b.passport_num = c.passport_num) AS blacklisted
FROM (FROM cards_hist WHERE {_IS_ACTIVE} AND card_num IS NOT NULL) k
LEFT JOIN (FROM accounts_hist WHERE {_IS_ACTIVE}) a ON a.account = k.account
LEFT JOIN (FROM clients_hist WHERE {_IS_ACTIVE}) c ON c.client_id = a.client"""

OWNERSHIP_PERIODS = f"""
WITH periods AS (
    SELECT DISTINCT k.card_num, a.client, c.passport_num,
           greatest(k.effective_from, a.effective_from, c.effective_from) AS since,
           least(k.effective_to, a.effective_to, c.effective_to) AS until
    FROM cards_hist k JOIN accounts_hist a ON a.account = k.account JOIN clients_hist c ON c.client_id = a.client
    WHERE NOT (k.deleted_flg OR a.deleted_flg OR c.deleted_flg) AND since <= until
      AND k.effective_from <= k.effective_to AND a.effective_from <= a.effective_to
      AND c.effective_from <= c.effective_to),
gaps AS (
    SELECT *, since - INTERVAL 1 SECOND > max(until) OVER (
        PARTITION BY card_num, client, passport_num ORDER BY since, until
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS after_gap
    FROM periods)
SELECT card_num, client, passport_num, min(since) AS held_from, strftime(max(until), {TIME_FORMAT}) AS held_to
FROM (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY card_num, client, passport_num ORDER BY since) AS stretch
    FROM gaps)
GROUP BY card_num, client, passport_num, stretch"""

JOINTLY_HELD_PASSPORTS = """
WITH held AS (
    FROM clients_hist
    WHERE NOT deleted_flg AND client_id IS NOT NULL AND passport_num <> '' AND effective_from <= effective_to),
shared AS (
    SELECT passport_num, moment, count(DISTINCT client_id) AS holders
    FROM (SELECT DISTINCT passport_num, effective_from AS moment FROM held) JOIN held USING (passport_num)
    WHERE moment BETWEEN effective_from AND effective_to
    GROUP BY ALL HAVING holders > 1)
SELECT passport_num, min(moment) AS first_shared_at, max(holders) AS peak_holders,
       (SELECT count(DISTINCT client_id) FROM held WHERE held.passport_num = shared.passport_num) AS all_holders
FROM shared GROUP BY passport_num"""

EXPIRING_DOCUMENTS = f"""
WITH holders AS (FROM ({CURRENT_HOLDERS}) WHERE client IS NOT NULL),
documents AS (
    SELECT client, 'passport' AS document, passport_valid_to AS expires_on, card_num FROM holders
    UNION SELECT client, 'contract', valid_to, card_num FROM holders)
SELECT client, document, expires_on, count(DISTINCT d.card_num) AS cards, count(f.card_num) AS transactions
FROM documents d LEFT JOIN fact_transactions f ON f.card_num = d.card_num
WHERE expires_on - {watermark_sql("fact_transactions")}::DATE BETWEEN 1 AND 30
GROUP BY ALL"""

CARD_VELOCITIES = """
SELECT trans_id, card_num, trans_date,
       count(*) FILTER (oper_result = 'reject') OVER (
           uses RANGE BETWEEN INTERVAL 20 MINUTE PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS rejects_20m,
       count(*) OVER (uses RANGE BETWEEN INTERVAL 1 HOUR PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS count_1h,
       coalesce(sum(amt) OVER (uses RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING), 0)
           ::DECIMAL(28, 2) AS amt_24h,
       date_sub('second', max(trans_date) OVER (
           uses RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING), trans_date) AS idle_seconds
FROM fact_transactions WHERE card_num IS NOT NULL AND trans_date IS NOT NULL
WINDOW uses AS (PARTITION BY card_num ORDER BY trans_date)"""

DAILY_TURNOVER = """
WITH credited AS (
    SELECT DISTINCT id, account, trans_date::DATE AS trans_day, oper_type, amt
    FROM (SELECT *, row_number() OVER () AS id FROM fact_transactions) JOIN cards_hist USING (card_num)
    WHERE trans_date BETWEEN effective_from AND effective_to AND account IS NOT NULL
      AND oper_result = 'success' AND oper_type IN ('deposit', 'payment', 'withdraw') AND amt IS NOT NULL)
SELECT *, sum(money_in - money_out) OVER (PARTITION BY account ORDER BY trans_day)::DECIMAL(38, 2) AS running_net
FROM (
    SELECT account, trans_day, count(*) AS transactions,
           coalesce(sum(amt) FILTER (oper_type = 'deposit'), 0)::DECIMAL(28, 2) AS money_in,
           coalesce(sum(amt) FILTER (oper_type <> 'deposit'), 0)::DECIMAL(28, 2) AS money_out
    FROM credited GROUP BY ALL)"""

UNUSUAL_AMOUNTS = """
SELECT *, quantile_disc(abs(amt - median_amt), 0.5) OVER (PARTITION BY card_num)::DECIMAL(18, 2) AS spread_amt
FROM (
    SELECT trans_id, trans_date, card_num, amt, quantile_disc(amt, 0.5) OVER (PARTITION BY card_num) AS median_amt
    FROM fact_transactions WHERE card_num IS NOT NULL AND amt > 0
    QUALIFY count(*) OVER (PARTITION BY card_num) >= 10)
QUALIFY spread_amt > 0 AND amt > median_amt + 20 * spread_amt::DECIMAL(28, 2)"""
