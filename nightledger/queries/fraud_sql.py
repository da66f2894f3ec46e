"""DuckDB SQL equivalents of the fraud queries, used to validate the Spark jobs.

Each rule is implemented independently over the rows in its scope. These queries are not optimised for performance.
"""

from __future__ import annotations

from nightledger.queries.ingestion_sql import watermark_sql
from nightledger.queries.warehouse_sql import NEW_BLACKLIST_ENTRIES

MART = """
SELECT f.trans_date, f.trans_id, f.card_num, f.oper_type, f.oper_result, k.account, f.terminal, f.amt,
       t.terminal_city, a.client, a.valid_to, concat(c.last_name, ' ', c.first_name, ' ', c.patronymic) AS fio,
       c.passport_num, c.passport_valid_to, c.phone
FROM fact_transactions f
LEFT JOIN cards_hist k ON k.card_num = f.card_num AND f.trans_date BETWEEN k.effective_from AND k.effective_to
LEFT JOIN terminals_hist t ON t.terminal_id = f.terminal AND f.trans_date BETWEEN t.effective_from AND t.effective_to
LEFT JOIN accounts_hist a ON a.account = k.account AND f.trans_date BETWEEN a.effective_from AND a.effective_to
LEFT JOIN clients_hist c ON c.client_id = a.client AND f.trans_date BETWEEN c.effective_from AND c.effective_to
WHERE f.trans_date IS NOT NULL"""

# The rules read the ``seen`` CTE: mart rows with a row number (``place``), repeated for each ``run`` that covers them.
_NUMBERED_MART = (
    f"SELECT *, row_number() OVER () AS place FROM ({MART} ORDER BY ALL NULLS FIRST)"
)
_SINGLE_RUN = f"SELECT *, 0 AS run FROM ({_NUMBERED_MART})"

_ALERT_COLUMNS = (
    "trans_id, card_num, event_dt, passport, fio, phone, event_type, report_dt"
)
_REPORT_COLUMNS = "event_dt, passport, fio, phone, event_type, report_dt"


def _daily_runs_sql(lookback: str) -> str:
    return f"""
SELECT * FROM ({_NUMBERED_MART}) JOIN (SELECT DISTINCT trans_date::DATE AS run FROM fact_transactions)
ON trans_date >= run - INTERVAL {lookback} AND trans_date < run + INTERVAL 1 DAY"""


def _labelled_hits_sql(event_type: str, from_clause: str) -> str:
    return f"""
SELECT trans_id, card_num, trans_date AS event_dt, passport_num AS passport, fio, phone, '{event_type}' AS event_type,
       trans_date::DATE AS report_dt, client, terminal, terminal_city, amt, run
FROM {from_clause}"""


def _different_cities_sql(minutes: int = 60) -> str:
    return _labelled_hits_sql(
        "different cities",
        f"""seen
WINDOW uses AS (PARTITION BY run, card_num ORDER BY place)
QUALIFY terminal_city <> lag(terminal_city) OVER uses
    AND trans_date <= lag(trans_date) OVER uses + INTERVAL {minutes} MINUTE""",
    )


def _amount_guessing_sql(latest_only: bool, minutes: int = 20) -> str:
    return _labelled_hits_sql(
        "suspicious ammounts",
        f"""(
    SELECT * REPLACE (
               max(passport_num) OVER four AS passport_num, max(fio) OVER four AS fio, max(phone) OVER four AS phone),
           list(amt) OVER four AS amounts, list(oper_result) OVER four AS results, min(trans_date) OVER four AS began,
           place = max(place) OVER (PARTITION BY run, card_num) AS is_latest
    FROM seen WHERE oper_type = 'withdraw'
    WINDOW four AS (PARTITION BY run, card_num ORDER BY place ROWS 3 PRECEDING))
WHERE amounts[1] > amounts[2] AND amounts[2] > amounts[3] AND amounts[3] > amounts[4]
  AND results[2] = 'reject' AND results[3] = 'reject' AND results[4] = 'success'
  AND trans_date <= began + INTERVAL {minutes} MINUTE {"AND is_latest" if latest_only else ""}""",
    )


_EXPIRED_PASSPORT_RULE = _labelled_hits_sql(
    "outdated passport", "seen WHERE trans_date > passport_valid_to"
)
_EXPIRED_CONTRACT_RULE = _labelled_hits_sql(
    "outdated contract", "seen WHERE trans_date > valid_to"
)
_BLACKLIST_RULE = _labelled_hits_sql(
    "blacklist passport",
    "seen JOIN fact_blacklist USING (passport_num) WHERE trans_date > entry_dt",
)
_DOCUMENT_RULES = (_EXPIRED_PASSPORT_RULE, _BLACKLIST_RULE, _EXPIRED_CONTRACT_RULE)
_NIGHTLY_BEHAVIOUR_RULES = (
    _different_cities_sql(),
    _amount_guessing_sql(latest_only=True),
)


def _hits(columns: str, input_sql: str, *rules: str) -> str:
    return f"WITH seen AS MATERIALIZED ({input_sql}) SELECT {columns} FROM ({' UNION ALL '.join(f'({r})' for r in rules)})"


EXPIRED_PASSPORTS = _hits(_ALERT_COLUMNS, _SINGLE_RUN, _EXPIRED_PASSPORT_RULE)
BLACKLISTED_PASSPORTS = _hits(_ALERT_COLUMNS, _SINGLE_RUN, _BLACKLIST_RULE)
EXPIRED_CONTRACTS = _hits(_ALERT_COLUMNS, _SINGLE_RUN, _EXPIRED_CONTRACT_RULE)
DOCUMENT_HITS = _hits(_ALERT_COLUMNS, _SINGLE_RUN, *_DOCUMENT_RULES)
CITY_CHANGES = _hits(_ALERT_COLUMNS, _SINGLE_RUN, _different_cities_sql())
LATEST_AMOUNT_GUESSING_HITS = _hits(
    _ALERT_COLUMNS, _SINGLE_RUN, _amount_guessing_sql(latest_only=True)
)
ALL_AMOUNT_GUESSING_HITS = _hits(
    _ALERT_COLUMNS, _SINGLE_RUN, _amount_guessing_sql(latest_only=False)
)
ALL_HITS = _hits(
    "* EXCLUDE (run)",
    _SINGLE_RUN,
    *_DOCUMENT_RULES,
    _different_cities_sql(),
    _amount_guessing_sql(latest_only=False),
)

_WATERMARK_DAY = f"{watermark_sql('fact_transactions')}::DATE"
LATEST_REPORT = f"""
{_hits(_REPORT_COLUMNS, f"{_SINGLE_RUN} WHERE trans_date >= {_WATERMARK_DAY} - INTERVAL 1 SECOND", *_DOCUMENT_RULES, *_NIGHTLY_BEHAVIOUR_RULES)}
WHERE report_dt >= {_WATERMARK_DAY}"""

BACKFILLED_REPORT = f"""
{_hits(_REPORT_COLUMNS, _daily_runs_sql("1 SECOND"), *_DOCUMENT_RULES, *_NIGHTLY_BEHAVIOUR_RULES)} WHERE report_dt = run"""

MIDNIGHT_MISSES = f"""
({_hits(_ALERT_COLUMNS, _daily_runs_sql("1 HOUR"), *_NIGHTLY_BEHAVIOUR_RULES)} WHERE report_dt = run)
EXCEPT ALL
({_hits(_ALERT_COLUMNS, _daily_runs_sql("1 SECOND"), *_NIGHTLY_BEHAVIOUR_RULES)} WHERE report_dt = run)"""

WITHDRAWAL_SEQUENCES = """
SELECT card_num, count(*) AS withdrawals,
       list(trans_date ORDER BY place)[1:4] AS dates,
       list(amt ORDER BY place)[1:4] AS amounts,
       list(oper_result ORDER BY place)[1:4] AS results
FROM (
    SELECT *, row_number() OVER (PARTITION BY card_num
        ORDER BY trans_date DESC, trans_id DESC NULLS LAST, oper_result DESC NULLS LAST, amt DESC NULLS LAST) AS place
    FROM fact_transactions WHERE oper_type = 'withdraw' AND trans_date IS NOT NULL)
GROUP BY card_num"""

HIT_TOTALS = f"""
SELECT CASE grouping(event_type, report_dt, terminal_city)
           WHEN 0 THEN 'city' WHEN 1 THEN 'day' WHEN 3 THEN 'rule' ELSE 'all' END AS grain,
       event_type, report_dt, terminal_city, count(*) AS hits, count(DISTINCT card_num) AS cards,
       count(DISTINCT client) AS clients, coalesce(sum(amt), 0)::DECIMAL(28, 2) AS hit_amt
FROM ({ALL_HITS})
GROUP BY ROLLUP (event_type, report_dt, terminal_city)"""

CLIENT_PROFILES = f"""
SELECT client, transactions, cards,
       count(*) FILTER (event_type = 'outdated passport') AS passport_hits,
       count(*) FILTER (event_type = 'blacklist passport') AS blacklist_hits,
       count(*) FILTER (event_type = 'outdated contract') AS contract_hits,
       count(*) FILTER (event_type = 'different cities') AS city_hits,
       count(*) FILTER (event_type = 'suspicious ammounts') AS guessing_hits,
       count(DISTINCT report_dt) AS hit_days, min(event_dt) AS first_hit_dt, max(event_dt) AS last_hit_dt
FROM (SELECT client, count(*) AS transactions, count(DISTINCT card_num) AS cards FROM ({MART}) GROUP BY client)
LEFT JOIN ({ALL_HITS}) USING (client)
WHERE client IS NOT NULL
GROUP BY ALL"""

TERMINAL_HOTSPOTS = f"""
SELECT terminal_city,
       row_number() OVER (PARTITION BY terminal_city ORDER BY hit_cards DESC, hits DESC, terminal)::INT AS place,
       terminal, hit_cards, hits, transactions, hits / transactions AS hit_rate
FROM (
    SELECT terminal_city, terminal, count(DISTINCT card_num) AS hit_cards, count(*) AS hits
    FROM ({ALL_HITS}) WHERE event_type IN ('different cities', 'suspicious ammounts') GROUP BY ALL)
JOIN (SELECT terminal_city, terminal, count(*) AS transactions FROM ({MART}) GROUP BY ALL)
USING (terminal_city, terminal)
QUALIFY place <= 10"""

CASES = f"""
SELECT card_num, min(event_dt) AS opened_at, max(event_dt) AS closed_at, count(*) AS hits,
       count(DISTINCT trans_id) AS transactions, string_agg(DISTINCT event_type, ',' ORDER BY event_type) AS event_types
FROM (
    SELECT *, count(*) FILTER (after_quiet) OVER (PARTITION BY card_num ORDER BY event_dt) AS case_number
    FROM (
        SELECT *,
               event_dt - INTERVAL 1 DAY > lag(event_dt) OVER (PARTITION BY card_num ORDER BY event_dt) AS after_quiet
        FROM ({ALL_HITS}) WHERE card_num IS NOT NULL))
GROUP BY card_num, case_number"""

_BACKTEST_SCENARIOS = [
    *(
        ("different cities", minutes, _different_cities_sql(minutes))
        for minutes in (15, 30, 60, 120, 240)
    ),
    *(
        ("suspicious ammounts", minutes, _amount_guessing_sql(False, minutes))
        for minutes in (5, 10, 20, 40, 60)
    ),
]
HITS_PER_THRESHOLD = f"WITH seen AS MATERIALIZED ({_SINGLE_RUN}) " + " UNION ALL ".join(
    f"""SELECT '{event_type}' AS event_type, {minutes} AS limit_minutes, count(*) AS hits, count(DISTINCT card_num) AS cards
        FROM ({rule})"""
    for event_type, minutes, rule in _BACKTEST_SCENARIOS
)

CLIENT_CITY_CHANGES = f"""
WITH uses AS MATERIALIZED ({_NUMBERED_MART})
SELECT u.client, u.trans_id, u.trans_date, u.card_num, u.terminal_city, max(w.trans_date) AS witness_dt
FROM uses u
JOIN (SELECT *, date_trunc('hour', trans_date) + to_hours(unnest([0, 1])) AS reaches FROM uses) w
  ON w.client = u.client AND w.reaches = date_trunc('hour', u.trans_date)
WHERE w.card_num <> u.card_num AND w.terminal_city <> u.terminal_city
  AND w.trans_date BETWEEN u.trans_date - INTERVAL 1 HOUR AND u.trans_date
GROUP BY u.place, u.client, u.trans_id, u.trans_date, u.card_num, u.terminal_city"""

USES_OF_NEWLY_LISTED_PASSPORTS = f"""
SELECT e.passport_num, entry_dt, count(trans_date) AS transactions, count(DISTINCT card_num) AS cards,
       coalesce(sum(amt) FILTER (oper_result = 'success'), 0)::DECIMAL(28, 2) AS success_amt,
       min(trans_date) AS first_dt, max(trans_date) AS last_dt
FROM ({NEW_BLACKLIST_ENTRIES}) e LEFT JOIN ({MART}) m ON m.passport_num = e.passport_num AND trans_date > entry_dt
GROUP BY ALL"""
