"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each statement reads the tables registered as views under their own names
and is written independently of the Spark plans, so tests can compare the
two.  Statements are assembled from small text helpers for the repeated
cell-parsing expressions.
"""

from __future__ import annotations

_SPACE_EDGES = r"'^[\s\p{Z}]+|[\s\p{Z}]+$'"
_NUMBER = r"'^[+-]?[0-9]+(\.[0-9]+)?$'"


def _clean(col: str, strip: str = "$,", all_space: bool = False) -> str:
    text = col
    for ch in strip:
        text = f"replace({text}, '{ch}', '')"
    if all_space:
        text = rf"regexp_replace({text}, '[\s\p{{Z}}]+', '', 'g')"
    else:
        text = f"regexp_replace({text}, {_SPACE_EDGES}, '', 'g')"
    return f"NULLIF({text}, '')"


def _num(col: str, dtype: str, strip: str = "$,", all_space: bool = False) -> str:
    t = _clean(col, strip, all_space)
    return f"(CASE WHEN regexp_matches({t}, {_NUMBER}) THEN TRY_CAST({t} AS {dtype}) END)"


def _date(col: str) -> str:
    return f"CAST(TRY_STRPTIME(substr({col}, 1, 10), '%Y-%m-%d') AS DATE)"


MONEY = "DECIMAL(18,2)"
UNITS = "DECIMAL(18,4)"

CURATE_MARKETDATA_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM market_rows)
SELECT portfolio_id, file_name, {_date('file_name')} AS file_date, row_no, code, security_name,
       {_num('units', UNITS)} AS units, {_num('price', UNITS)} AS price,
       {_num('market_value', MONEY)} AS market_value, security_ratio,
       {_num('security_value', MONEY)} AS security_value
FROM d
QUALIFY row_no < max(row_no) OVER (PARTITION BY portfolio_id, file_name)
"""

CURATE_SUMMARYDATA_SQL = f"""
SELECT DISTINCT portfolio_id, file_name, {_date('file_name')} AS file_date, row_no, measure, value
FROM summary_rows
"""

CURATE_LOANDETAILS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM loan_rows)
SELECT portfolio_id, file_name, {_date('file_name')} AS file_date, row_no, repayment_style, loan_type,
       interest_rate,
       (CASE WHEN regexp_matches({_clean('repayments_remaining', ',', True)}, '^[+-]?[0-9]+$')
             THEN TRY_CAST({_clean('repayments_remaining', ',', True)} AS INTEGER) END) AS repayments_remaining,
       estimated_expiry_date
FROM d
"""

CURATE_INTEREST_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM interest_rows)
SELECT portfolio_id, file_name, {_date('file_name')} AS file_date, row_no,
       {_num('interest_charged', MONEY)} AS interest_charged,
       {_num('interest_earned', MONEY)} AS interest_earned
FROM d
"""

_NOTICE = "'No transaction data found for this facility ID.'"

CURATE_TRANSACTIONS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM txn_rows)
SELECT portfolio_id, file_name, {_date('file_name')} AS file_date, row_no,
       NULLIF(txn_date, {_NOTICE}) AS txn_date, NULLIF(details, {_NOTICE}) AS details,
       NULLIF(debit, {_NOTICE}) AS debit,
       {_num(f'NULLIF(credit, {_NOTICE})', MONEY)} AS credit,
       {_num(f'NULLIF(balance, {_NOTICE})', MONEY)} AS balance
FROM d
"""

_BROKER_TYPES = [
    ("last", "DECIMAL(18,4)"),
    ("fx_rate", "DECIMAL(18,6)"),
    ("chess_holdings", UNITS),
    ("collateral", UNITS),
    ("recent_buys", UNITS),
    ("recent_sells", UNITS),
    ("open_sells", UNITS),
    ("cond_sells", UNITS),
    ("available_to_sell", UNITS),
    ("value_aud", MONEY),
]
_BROKER_NUMS = {c: f"{_num(c, t, strip='')} AS {c}" for c, t in _BROKER_TYPES}

CURATE_BROKER_HOLDINGS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM broker_rows)
SELECT portfolio_id, file_name, {_date('file_name')} AS file_date, row_no, account_number, account_name, code,
       {_BROKER_NUMS['last']}, currency, {_BROKER_NUMS['fx_rate']}, {_BROKER_NUMS['chess_holdings']},
       {_BROKER_NUMS['collateral']}, {_BROKER_NUMS['recent_buys']}, {_BROKER_NUMS['recent_sells']},
       {_BROKER_NUMS['open_sells']}, {_BROKER_NUMS['cond_sells']}, {_BROKER_NUMS['available_to_sell']},
       {_BROKER_NUMS['value_aud']}
FROM d
"""

# Open positions of both platforms: latest capture per platform and date, zero units dropped.
_POSITIONS_CTE = f"""
nab_cells AS (
  SELECT *, {_date('file_name')} AS file_date FROM (SELECT DISTINCT * FROM market_rows)
),
nab AS (
  SELECT portfolio_id, 'NAB' AS platform, file_name, row_no, file_date, code,
         {_num('units', UNITS)} AS units, {_num('price', UNITS)} AS price,
         {_num('market_value', MONEY)} AS market_value
  FROM nab_cells
  QUALIFY file_name = max(file_name) OVER (PARTITION BY portfolio_id, file_date)
      AND row_no < max(row_no) OVER (PARTITION BY portfolio_id, file_name)
),
cmc_cells AS (
  SELECT *, {_date('file_name')} AS file_date FROM (SELECT DISTINCT * FROM broker_rows)
),
cmc AS (
  SELECT portfolio_id, 'CMC' AS platform, file_name, row_no, file_date, code,
         {_num('chess_holdings', UNITS, '')} AS units, {_num('last', UNITS, '')} AS price,
         {_num('value_aud', MONEY, '')} AS market_value
  FROM cmc_cells
  QUALIFY file_name = max(file_name) OVER (PARTITION BY portfolio_id, file_date)
),
positions AS (
  SELECT * FROM (SELECT * FROM nab UNION ALL SELECT * FROM cmc) WHERE units IS DISTINCT FROM 0
)"""


def _changes(measure: str, prefix: str, dtype: str, window: str, lags=(1, 5, 21), pct=True, guard="TRUE") -> str:
    cols = []
    for n in lags:
        cols.append(
            f"CAST(CASE WHEN {guard} THEN {measure} - lag({measure}, {n}) OVER {window} END AS {dtype}) AS {prefix}_diff_{n}"
        )
    if pct:
        for n in lags:
            prev = f"lag({measure}, {n}) OVER {window}"
            cols.append(
                f"CASE WHEN {guard} THEN CAST({measure} - {prev} AS DOUBLE) / NULLIF(CAST({prev} AS DOUBLE), 0) END AS {prefix}_pct_{n}"
            )
    return ",\n       ".join(cols)


UNIT_HOLDINGS_SQL = f"""
WITH {_POSITIONS_CTE}
SELECT portfolio_id, platform, file_name, row_no, file_date, code, units, price, market_value,
       {_changes('market_value', 'mv', MONEY, 'w', guard='code IS NOT NULL')},
       {_changes('units', 'units', UNITS, 'w', guard='code IS NOT NULL')}
FROM positions
WINDOW w AS (PARTITION BY portfolio_id, code ORDER BY file_date, market_value ASC NULLS LAST, platform, row_no)
"""

UNIT_HOLDINGS_PER_PLATFORM_SQL = f"""
WITH {_POSITIONS_CTE}
SELECT portfolio_id, platform, file_name, row_no, file_date, code, units, market_value,
       {_changes('market_value', 'mv', MONEY, 'w', guard='code IS NOT NULL')},
       {_changes('units', 'units', UNITS, 'w', guard='code IS NOT NULL')}
FROM positions
WINDOW w AS (PARTITION BY portfolio_id, platform, code ORDER BY file_date, market_value ASC NULLS LAST, row_no)
"""

_BANK_CTE = f"""{_POSITIONS_CTE},
platform_values AS (
  SELECT portfolio_id, file_date, platform, CAST(COALESCE(SUM(market_value), 0) AS {MONEY}) AS market_value
  FROM positions GROUP BY portfolio_id, file_date, platform
),
summary_latest AS (
  SELECT *, {_date('file_name')} AS file_date FROM summary_rows
  QUALIFY file_name = max(file_name) OVER (PARTITION BY portfolio_id, {_date('file_name')})
),
loans AS (
  SELECT portfolio_id, file_date, {_num('value', MONEY, '$,', True)} AS loan_value
  FROM summary_latest WHERE measure = 'Loan Value'
  QUALIFY row_number() OVER (PARTITION BY portfolio_id, file_date ORDER BY row_no) = 1
),
rates AS (
  SELECT portfolio_id, {_date('file_name')} AS file_date,
         {_num('interest_rate', 'DECIMAL(9,4)', '%,', True)} AS interest_rate
  FROM loan_rows
  QUALIFY row_number() OVER (PARTITION BY portfolio_id, {_date('file_name')} ORDER BY file_name DESC, row_no) = 1
),
bank_base AS (
  SELECT v.portfolio_id, v.file_date, v.platform, v.market_value,
         CAST(CASE WHEN v.platform = 'CMC' THEN 0 ELSE l.loan_value END AS {MONEY}) AS loan_value,
         CAST(v.market_value - CASE WHEN v.platform = 'CMC' THEN 0 ELSE l.loan_value END AS {MONEY}) AS equity,
         CAST(CASE WHEN v.platform = 'CMC' THEN 0 ELSE r.interest_rate END AS DECIMAL(9,4)) AS interest_rate
  FROM platform_values v
  JOIN loans l ON l.portfolio_id = v.portfolio_id AND l.file_date = v.file_date
  LEFT JOIN rates r ON r.portfolio_id = v.portfolio_id AND r.file_date = v.file_date
),
bank AS (
  SELECT *,
       CAST(interest_rate - lag(interest_rate) OVER w AS DECIMAL(9,4)) AS rate_diff_1,
       {_changes('market_value', 'mv', MONEY, 'w')},
       {_changes('equity', 'equity', MONEY, 'w')}
  FROM bank_base
  WINDOW w AS (PARTITION BY portfolio_id, platform ORDER BY file_date)
)"""

BANK_HOLDINGS_SQL = f"""
WITH {_BANK_CTE}
SELECT * FROM bank
"""

_TOTAL_CTE = f"""{_BANK_CTE},
total_base AS (
  SELECT portfolio_id, file_date,
         CAST(COALESCE(SUM(market_value), 0) AS {MONEY}) AS market_value,
         CAST(COALESCE(SUM(loan_value), 0) AS {MONEY}) AS loan_value,
         CAST(COALESCE(SUM(equity), 0) AS {MONEY}) AS equity
  FROM bank GROUP BY portfolio_id, file_date
),
total AS (
  SELECT *,
       CAST(loan_value - lag(loan_value) OVER w AS {MONEY}) AS loan_diff_1,
       {_changes('market_value', 'mv', MONEY, 'w')},
       {_changes('equity', 'equity', MONEY, 'w')}
  FROM total_base
  WINDOW w AS (PARTITION BY portfolio_id ORDER BY file_date)
)"""

TOTAL_HOLDINGS_SQL = f"""
WITH {_TOTAL_CTE}
SELECT * FROM total
"""

LATEST_PLATFORM_FIGURES_SQL = f"""
WITH {_BANK_CTE}
SELECT portfolio_id, platform, file_date, equity, equity_diff_1, equity_diff_5, equity_diff_21,
       equity_pct_1, equity_pct_5, equity_pct_21, interest_rate, rate_diff_1
FROM bank WHERE file_date <= DATE '2024-12-31'
QUALIFY row_number() OVER (PARTITION BY portfolio_id, platform ORDER BY file_date DESC) = 1
"""

LATEST_TOTAL_FIGURES_SQL = f"""
WITH {_TOTAL_CTE}
SELECT portfolio_id, file_date, equity, equity_diff_1, equity_diff_5, equity_diff_21,
       equity_pct_1, equity_pct_5, equity_pct_21, loan_value, loan_diff_1
FROM total WHERE file_date <= DATE '2024-12-31'
QUALIFY row_number() OVER (PARTITION BY portfolio_id ORDER BY file_date DESC) = 1
"""

RATE_CHANGE_HISTORY_SQL = f"""
WITH {_BANK_CTE}
SELECT portfolio_id, file_date, interest_rate, rate_diff_1 FROM bank
WHERE platform = 'NAB' AND rate_diff_1 IS DISTINCT FROM 0
"""

LOAN_CHANGE_HISTORY_SQL = f"""
WITH {_TOTAL_CTE}
SELECT portfolio_id, file_date, loan_value, loan_diff_1, CAST(-loan_diff_1 AS {MONEY}) AS repaid FROM total
WHERE loan_diff_1 IS DISTINCT FROM 0
"""

FRESHNESS_STATUS_SQL = f"""
WITH md AS (
  SELECT portfolio_id, max({_date('file_name')}) AS d FROM (
    SELECT portfolio_id, file_name FROM market_rows GROUP BY ALL HAVING min(row_no) < max(row_no)
  ) WHERE {_date('file_name')} <= DATE '2024-12-31' GROUP BY portfolio_id
),
sd AS (SELECT portfolio_id, max({_date('file_name')}) AS d FROM summary_rows
       WHERE {_date('file_name')} <= DATE '2024-12-31' GROUP BY portfolio_id),
ld AS (SELECT portfolio_id, max({_date('file_name')}) AS d FROM loan_rows
       WHERE {_date('file_name')} <= DATE '2024-12-31' GROUP BY portfolio_id),
f AS (
  SELECT p.portfolio_id, DATE '2024-12-31' AS as_of,
         CASE WHEN md.d IS NULL OR sd.d IS NULL OR ld.d IS NULL THEN NULL ELSE least(md.d, sd.d, ld.d) END AS data_updated
  FROM portfolios p
  LEFT JOIN md USING (portfolio_id) LEFT JOIN sd USING (portfolio_id) LEFT JOIN ld USING (portfolio_id)
  WHERE p.feed = 'rows'
)
SELECT portfolio_id, as_of, data_updated, COALESCE(data_updated = as_of, FALSE) AS is_fresh,
       CASE WHEN COALESCE(data_updated = as_of, FALSE)
            THEN 'Data up to date for today: ' || strftime(data_updated, '%Y-%m-%d')
            ELSE 'ERROR - data out of date, most recent date: ' || COALESCE(strftime(data_updated, '%Y-%m-%d'), 'n/a')
                 || ', todays date: ' || strftime(as_of, '%Y-%m-%d') END AS line
FROM f
"""

_CAPTURE_DAYS_CTE = f"""
days AS (
  SELECT portfolio_id, {_date('file_name')} AS file_date, count(DISTINCT file_name) AS captures
  FROM market_rows GROUP BY ALL
),
bounds AS (SELECT portfolio_id, min(file_date) AS lo, max(file_date) AS hi FROM days GROUP BY portfolio_id),
missing AS (
  SELECT b.portfolio_id, CAST(g.d AS DATE) AS missing_date
  FROM bounds b, LATERAL generate_series(b.lo, b.hi, INTERVAL 1 DAY) AS g(d)
  WHERE isodow(g.d) <= 5 AND CAST(g.d AS DATE) > b.lo AND CAST(g.d AS DATE) < b.hi
    AND NOT EXISTS (SELECT 1 FROM days x WHERE x.portfolio_id = b.portfolio_id AND x.file_date = CAST(g.d AS DATE))
)"""

MISSED_CAPTURES_SQL = f"""
WITH {_CAPTURE_DAYS_CTE}
SELECT portfolio_id, missing_date FROM missing
"""

CAPTURE_COVERAGE_SQL = f"""
WITH {_CAPTURE_DAYS_CTE}
SELECT d.portfolio_id, min(file_date) AS first_date, max(file_date) AS last_date,
       count(*) AS capture_days,
       (SELECT count(DISTINCT file_name) FROM market_rows m WHERE m.portfolio_id = d.portfolio_id) AS captures,
       (SELECT count(*) FROM missing x WHERE x.portfolio_id = d.portfolio_id) AS missed_weekdays,
       count(*) FILTER (WHERE captures >= 2) AS double_days
FROM days d GROUP BY d.portfolio_id
"""


def _double(table: str) -> str:
    return f"""SELECT '{table}' AS dataset, portfolio_id, {_date('file_name')} AS file_date,
       count(DISTINCT file_name) AS captures, max(file_name) AS kept_file
FROM {table} GROUP BY ALL HAVING count(DISTINCT file_name) >= 2"""


DOUBLE_CAPTURES_SQL = "\nUNION ALL\n".join(
    _double(t) for t in ("market_rows", "summary_rows", "loan_rows", "interest_rows", "txn_rows", "broker_rows")
)

MONTHLY_INTEREST_CHARGED_SQL = f"""
SELECT portfolio_id, CAST(date_trunc('month', {_date('file_name')}) AS DATE) AS month_start,
       {_date('file_name')} AS last_capture_date,
       {_num('interest_charged', MONEY)} AS interest_charged,
       {_num('interest_earned', MONEY)} AS interest_earned
FROM interest_rows
QUALIFY row_number() OVER (PARTITION BY portfolio_id, date_trunc('month', {_date('file_name')})
                           ORDER BY file_name DESC, row_no) = 1
"""

CODE_EXPOSURE_SQL = f"""
WITH {_POSITIONS_CTE}
SELECT file_date, code, count(DISTINCT portfolio_id) AS holders, count(*) AS row_count,
       CAST(COALESCE(sum(units), 0) AS DECIMAL(24,4)) AS total_units,
       CAST(COALESCE(sum(market_value), 0) AS DECIMAL(24,2)) AS total_market_value
FROM positions WHERE code IS NOT NULL GROUP BY file_date, code
"""


def _bad(table: str, column: str, strip: str, where: str = "TRUE", skip_last: bool = False) -> str:
    t = _clean(column, strip)
    last = "QUALIFY row_no < max(row_no) OVER (PARTITION BY portfolio_id, file_name)" if skip_last else ""
    return f"""SELECT '{table}' AS table_name, '{column}' AS column_name, portfolio_id, file_name, row_no, {column} AS cell
FROM (SELECT * FROM (SELECT DISTINCT * FROM {table}) {last})
WHERE {where} AND {t} IS NOT NULL AND NOT regexp_matches({t}, {_NUMBER})"""


QUARANTINE_BAD_CELLS_SQL = "\nUNION ALL\n".join(
    [_bad("market_rows", c, "$,", skip_last=True) for c in ("units", "price", "market_value", "security_value")]
    + [_bad("interest_rows", c, "$,") for c in ("interest_charged", "interest_earned")]
    + [_bad("txn_rows", c, "$,", where=f"{c} <> {_NOTICE}") for c in ("credit", "balance")]
    + [_bad("summary_rows", "value", "$,", where="measure = 'Loan Value'")]
    + [_bad("broker_rows", c, "") for c in ("last", "fx_rate", "chess_holdings", "value_aud")]
)

ORACLE_SQL = {
    "curate_marketdata": CURATE_MARKETDATA_SQL,
    "curate_summarydata": CURATE_SUMMARYDATA_SQL,
    "curate_loandetails": CURATE_LOANDETAILS_SQL,
    "curate_interest": CURATE_INTEREST_SQL,
    "curate_transactions": CURATE_TRANSACTIONS_SQL,
    "curate_broker_holdings": CURATE_BROKER_HOLDINGS_SQL,
    "unit_holdings": UNIT_HOLDINGS_SQL,
    "unit_holdings_per_platform": UNIT_HOLDINGS_PER_PLATFORM_SQL,
    "bank_holdings": BANK_HOLDINGS_SQL,
    "total_holdings": TOTAL_HOLDINGS_SQL,
    "latest_platform_figures": LATEST_PLATFORM_FIGURES_SQL,
    "latest_total_figures": LATEST_TOTAL_FIGURES_SQL,
    "rate_change_history": RATE_CHANGE_HISTORY_SQL,
    "loan_change_history": LOAN_CHANGE_HISTORY_SQL,
    "freshness_status": FRESHNESS_STATUS_SQL,
    "missed_captures": MISSED_CAPTURES_SQL,
    "capture_coverage": CAPTURE_COVERAGE_SQL,
    "double_captures": DOUBLE_CAPTURES_SQL,
    "monthly_interest_charged": MONTHLY_INTEREST_CHARGED_SQL,
    "code_exposure": CODE_EXPOSURE_SQL,
    "quarantine_bad_cells": QUARANTINE_BAD_CELLS_SQL,
}


_TXN_CURATED = f"""
txn AS (
  SELECT DISTINCT portfolio_id, file_name, row_no,
         NULLIF(txn_date, {_NOTICE}) AS txn_date, NULLIF(details, {_NOTICE}) AS details,
         NULLIF(debit, {_NOTICE}) AS debit, NULLIF(credit, {_NOTICE}) AS credit, NULLIF(balance, {_NOTICE}) AS balance
  FROM txn_rows
)"""

DISTINCT_TRANSACTIONS_SQL = f"""
WITH {_TXN_CURATED}
SELECT portfolio_id, CAST(TRY_STRPTIME(txn_date, '%d/%m/%Y') AS DATE) AS txn_date,
       regexp_replace(details, {_SPACE_EDGES}, '', 'g') AS details,
       {_num('debit', MONEY)} AS debit, {_num('credit', MONEY)} AS credit, {_num('balance', MONEY)} AS balance,
       min({_date('file_name')}) AS first_seen, max({_date('file_name')}) AS last_seen,
       count(DISTINCT file_name) AS listings
FROM txn WHERE txn_date IS NOT NULL
GROUP BY ALL
"""

UNIT_CHANGE_HISTORY_SQL = f"""
WITH {_POSITIONS_CTE},
u AS (
  SELECT *, CAST(CASE WHEN code IS NOT NULL THEN units - lag(units) OVER w END AS {UNITS}) AS units_diff_1
  FROM positions
  WINDOW w AS (PARTITION BY portfolio_id, code ORDER BY file_date, market_value ASC NULLS LAST, platform, row_no)
)
SELECT portfolio_id, platform, file_name, row_no, file_date, code, units, units_diff_1
FROM u WHERE units_diff_1 IS DISTINCT FROM 0
"""

ANNUALISED_GROWTH_SQL = f"""
WITH {_BANK_CTE},
nab_bank AS (SELECT * FROM bank WHERE platform = 'NAB' AND file_date <= DATE '2024-12-31'),
g AS (
  SELECT portfolio_id,
         max(equity) FILTER (WHERE file_date = DATE '2022-09-12') AS start_equity,
         max(equity) FILTER (WHERE file_date = DATE '2024-12-31') AS end_equity
  FROM nab_bank GROUP BY portfolio_id
),
y AS (SELECT *, CAST(end_equity - start_equity AS {MONEY}) AS growth,
             (DATE '2024-12-31' - DATE '2022-09-12') / 365.0 AS years FROM g)
SELECT portfolio_id, start_equity, end_equity, growth, years,
       round_even(CAST(growth AS DOUBLE) / years * 100 / NULLIF(CAST(end_equity - growth AS DOUBLE), 0), 2) AS growth_pct
FROM y
"""

HOLDINGS_AS_OF_SQL = f"""
WITH {_POSITIONS_CTE},
u AS (
  SELECT *, CAST(CASE WHEN code IS NOT NULL THEN market_value - lag(market_value) OVER w END AS {MONEY}) AS mv_diff_1,
         CAST(CASE WHEN code IS NOT NULL THEN units - lag(units) OVER w END AS {UNITS}) AS units_diff_1
  FROM positions
  WINDOW w AS (PARTITION BY portfolio_id, code ORDER BY file_date, market_value ASC NULLS LAST, platform, row_no)
)
SELECT portfolio_id, platform, file_name, row_no, file_date, code, units, price, market_value, mv_diff_1, units_diff_1
FROM u WHERE file_date <= DATE '2024-12-31'
QUALIFY file_date = max(file_date) OVER (PARTITION BY portfolio_id, platform)
"""

RATE_CHANGE_ALERT_SQL = f"""
WITH {_BANK_CTE}
SELECT portfolio_id, rate_diff_1 AS change,
       CASE WHEN rate_diff_1 IS NOT DISTINCT FROM 0 THEN ''
            ELSE 'Interest rate has increased by:  ' ||
                 COALESCE(CASE WHEN rate_diff_1 = trunc(rate_diff_1, 1) THEN printf('%.1f', rate_diff_1)
                               ELSE rtrim(printf('%.4f', rate_diff_1), '0') END, 'n/a') || '%' END AS line
FROM bank WHERE platform = 'NAB' AND file_date <= DATE '2024-12-31'
QUALIFY row_number() OVER (PARTITION BY portfolio_id ORDER BY file_date DESC) = 1
"""

_DOCS_SCAN_CTE = """
scanned AS (
  SELECT portfolio_id, object_key,
         CASE split_part(object_key, '/', 1)
           WHEN 'market-data-html-raw' THEN 'marketdata' WHEN 'summary-data-html-raw' THEN 'summarydata'
           WHEN 'transactions-html-raw' THEN 'transactions' WHEN 'interest-html-raw' THEN 'interest'
           WHEN 'loan-details-html-raw' THEN 'loandetails' WHEN 'cmc-holdings' THEN 'cmc_holdings' END AS dataset,
         regexp_extract(object_key, '[^/]*$') AS file_name,
         CAST(TRY_STRPTIME(substr(regexp_extract(object_key, '[^/]*$'), 1, 10), '%Y-%m-%d') AS DATE) AS file_date,
         doc_id, landed_at, body
  FROM snapshot_docs
  QUALIFY row_number() OVER (PARTITION BY portfolio_id, object_key ORDER BY landed_at DESC, doc_id DESC) = 1
),
dated AS (SELECT * FROM scanned WHERE dataset IS NOT NULL AND file_date IS NOT NULL)"""

SCAN_SNAPSHOT_FILES_SQL = f"""
WITH {_DOCS_SCAN_CTE}
SELECT portfolio_id, object_key, dataset, file_name, file_date, doc_id, timezone('UTC', landed_at) AS landed_at, body
FROM dated
"""

LATEST_SNAPSHOT_FILES_SQL = f"""
WITH {_DOCS_SCAN_CTE}
SELECT portfolio_id, dataset, file_date, object_key, doc_id,
       CAST(count(*) OVER (PARTITION BY portfolio_id, dataset, file_date) - 1 AS INTEGER) AS superseded
FROM dated
QUALIFY row_number() OVER (PARTITION BY portfolio_id, dataset, file_date ORDER BY file_name DESC) = 1
"""

LANDING_DUPLICATES_SQL = """
SELECT portfolio_id, object_key, count(*) AS copies, timezone('UTC', min(landed_at)) AS first_landed,
       timezone('UTC', max(landed_at)) AS last_landed,
       count(DISTINCT body) > 1 AS bodies_differ
FROM snapshot_docs WHERE NOT ends_with(object_key, '/')
GROUP BY portfolio_id, object_key HAVING count(*) >= 2
"""

SELECT_BROKER_DOWNLOAD_SQL = """
WITH m AS (
  SELECT *, timezone('Australia/Melbourne', modified_at) AS local_ts FROM download_manifest
  WHERE contains(file_name, 'StockHoldings-')
)
SELECT portfolio_id, CAST(local_ts AS DATE) AS local_date, entry_id, file_name, timezone('UTC', modified_at) AS modified_at,
       'cmc-holdings/' || strftime(local_ts, '%Y-%m-%d--%H-%M-%p') || '.csv' AS object_key, content AS body
FROM m LEFT JOIN download_files USING (entry_id)
QUALIFY row_number() OVER (PARTITION BY portfolio_id, CAST(local_ts AS DATE)
                           ORDER BY file_name DESC, modified_at DESC, entry_id DESC) = 1
"""

LVR_RECONCILIATION_SQL = f"""
WITH {_BANK_CTE},
lvr AS (
  SELECT portfolio_id, file_date, {_num('value', 'DECIMAL(9,4)', '%,', True)} AS reported_lvr
  FROM summary_latest WHERE measure = 'Loan to Value Ratio'
  QUALIFY row_number() OVER (PARTITION BY portfolio_id, file_date ORDER BY row_no) = 1
),
j AS (
  SELECT b.portfolio_id, b.file_date, b.market_value, b.loan_value,
         round_even(CAST(b.loan_value AS DOUBLE) * 100 / NULLIF(CAST(b.market_value AS DOUBLE), 0), 2) AS computed_lvr,
         l.reported_lvr
  FROM bank b LEFT JOIN lvr l ON l.portfolio_id = b.portfolio_id AND l.file_date = b.file_date
  WHERE b.platform = 'NAB'
)
SELECT *, round_even(computed_lvr - CAST(reported_lvr AS DOUBLE), 2) AS lvr_gap FROM j
"""

ORACLE_SQL.update(
    {
        "lvr_reconciliation": LVR_RECONCILIATION_SQL,
        "distinct_transactions": DISTINCT_TRANSACTIONS_SQL,
        "unit_change_history": UNIT_CHANGE_HISTORY_SQL,
        "annualised_growth": ANNUALISED_GROWTH_SQL,
        "holdings_as_of": HOLDINGS_AS_OF_SQL,
        "rate_change_alert": RATE_CHANGE_ALERT_SQL,
        "scan_snapshot_files": SCAN_SNAPSHOT_FILES_SQL,
        "latest_snapshot_files": LATEST_SNAPSHOT_FILES_SQL,
        "landing_duplicates": LANDING_DUPLICATES_SQL,
        "select_broker_download": SELECT_BROKER_DOWNLOAD_SQL,
    }
)


def _plain4(x: str) -> str:
    """Text of a 4-decimal number without trailing zeros (pattern 0.####); NULL as n/a."""
    return f"COALESCE(rtrim(rtrim(printf('%.4f', {x}), '0'), '.'), 'n/a')"


def _currency(x: str) -> str:
    """Whole dollars rounded half-even with separators, sign from the unrounded value; NULL as n/a."""
    return (
        f"COALESCE(CASE WHEN {x} >= 0 THEN '$' ELSE '-$' END || "
        f"format('{{:,}}', CAST(round_even(abs({x}), 0) AS BIGINT)), 'n/a')"
    )


def _pct2(x: str) -> str:
    """A fraction as a percentage rounded half-even to 2 places, pattern 0.0#; NULL as n/a."""
    r = f"round_even({x} * 100, 2)"
    return (
        f"COALESCE(CASE WHEN {r} = trunc({r}, 1) THEN printf('%.1f', {r}) ELSE printf('%.2f', {r}) END, 'n/a')"
    )


UNIT_CHANGE_ALERTS_SQL = f"""
WITH {_POSITIONS_CTE},
u AS (
  SELECT *, CAST(CASE WHEN code IS NOT NULL THEN units - lag(units) OVER w END AS {UNITS}) AS units_diff_1
  FROM positions
  WINDOW w AS (PARTITION BY portfolio_id, code ORDER BY file_date, market_value ASC NULLS LAST, platform, row_no)
),
a AS (
  SELECT portfolio_id, market_value, platform, code, row_no,
         'Units added today  ' || COALESCE(code, 'n/a') || ':  ' || {_plain4('units')} || ' (+' || {_plain4('units_diff_1')} || ')' AS line
  FROM u WHERE file_date = DATE '2024-12-31' AND units_diff_1 IS DISTINCT FROM 0
)
SELECT p.portfolio_id, CAST(count(a.line) AS INTEGER) AS alert_count,
       COALESCE(string_agg(a.line, chr(10) ORDER BY a.market_value ASC NULLS LAST, a.platform, a.code, a.row_no), '') AS lines
FROM (SELECT DISTINCT portfolio_id FROM u) p LEFT JOIN a USING (portfolio_id)
GROUP BY p.portfolio_id
"""

LOAN_CHANGE_ALERT_SQL = f"""
WITH {_TOTAL_CTE}
SELECT portfolio_id, loan_diff_1 AS change,
       CASE WHEN loan_diff_1 IS NOT DISTINCT FROM 0 THEN ''
            ELSE 'Loan amount reduced by:  ' || {_currency('-loan_diff_1')} END AS line
FROM total WHERE file_date <= DATE '2024-12-31'
QUALIFY row_number() OVER (PARTITION BY portfolio_id ORDER BY file_date DESC) = 1
"""


def _equity_block(source: str, block: str) -> str:
    labels = {1: "- daily diff:  ", 5: "- 5 bus day diff:  ", 21: "- 21 bus day diff:  "}
    diffs = ", ".join(
        f"'{labels[n]}' || {_currency(f'equity_diff_{n}')} || ' (' || "
        f"CASE WHEN equity_pct_{n} IS NULL THEN 'n/a' ELSE {_pct2(f'equity_pct_{n}')} || '%' END || ')' AS diff_{n}_line"
        for n in (1, 5, 21)
    )
    return f"SELECT portfolio_id, {block} AS block, {block} || ' Equity:  ' || {_currency('equity')} AS equity_line, {diffs} FROM {source}"


REPORT_EQUITY_LINES_SQL = f"""
WITH {_TOTAL_CTE},
lb AS (
  SELECT * FROM bank WHERE file_date <= DATE '2024-12-31'
  QUALIFY row_number() OVER (PARTITION BY portfolio_id, platform ORDER BY file_date DESC) = 1
),
lt AS (
  SELECT * FROM total WHERE file_date <= DATE '2024-12-31'
  QUALIFY row_number() OVER (PARTITION BY portfolio_id ORDER BY file_date DESC) = 1
)
{_equity_block('lb', 'platform')}
UNION ALL
{_equity_block('lt', "'Total'")}
"""

ORACLE_SQL.update(
    {
        "unit_change_alerts": UNIT_CHANGE_ALERTS_SQL,
        "loan_change_alert": LOAN_CHANGE_ALERT_SQL,
        "report_equity_lines": REPORT_EQUITY_LINES_SQL,
    }
)


def _latest(table: str, source: str) -> str:
    return f"""SELECT portfolio_id, '{source}' AS source, max({_date('file_name')}) AS latest_date FROM {table}
  WHERE {_date('file_name')} <= DATE '2024-12-31' GROUP BY portfolio_id"""


SOURCE_LATEST_DATES_SQL = f"""
WITH md AS (
  SELECT portfolio_id, 'marketdata' AS source, max({_date('file_name')}) AS latest_date FROM (
    SELECT portfolio_id, file_name FROM market_rows GROUP BY ALL HAVING min(row_no) < max(row_no)
  ) WHERE {_date('file_name')} <= DATE '2024-12-31' GROUP BY portfolio_id
),
latest AS (
  SELECT * FROM md
  UNION ALL {_latest('summary_rows', 'summarydata')}
  UNION ALL {_latest('loan_rows', 'loandetails')}
  UNION ALL {_latest('interest_rows', 'interest')}
  UNION ALL {_latest('txn_rows', 'transactions')}
  UNION ALL {_latest('broker_rows', 'cmc_holdings')}
),
base AS (
  SELECT p.portfolio_id, s.source FROM portfolios p,
    (VALUES ('marketdata'), ('summarydata'), ('loandetails'), ('interest'), ('transactions'), ('cmc_holdings')) s(source)
  WHERE p.feed = 'rows'
)
SELECT b.portfolio_id, b.source, l.latest_date,
       CAST(DATE '2024-12-31' - l.latest_date AS INTEGER) AS days_behind,
       b.source IN ('marketdata', 'summarydata', 'loandetails') AS used_for_freshness
FROM base b LEFT JOIN latest l USING (portfolio_id, source)
"""

LATE_LANDINGS_SQL = """
WITH d AS (
  SELECT doc_id, portfolio_id, object_key, landed_at,
         regexp_extract(object_key, '[^/]*$') AS name,
         split_part(object_key, '/', 1) AS prefix
  FROM snapshot_docs
),
c AS (
  SELECT *, timezone('Australia/Melbourne', TRY_STRPTIME(substr(name, 1, 17), '%Y-%m-%d--%H-%M')) AS captured_tz
  FROM d
  WHERE prefix IN ('market-data-html-raw', 'summary-data-html-raw', 'transactions-html-raw', 'interest-html-raw',
                   'loan-details-html-raw', 'cmc-holdings')
    AND TRY_STRPTIME(substr(name, 1, 10), '%Y-%m-%d') IS NOT NULL
)
SELECT doc_id, portfolio_id, object_key, timezone('UTC', captured_tz) AS captured_at, timezone('UTC', landed_at) AS landed_at,
       (epoch_us(landed_at) - epoch_us(captured_tz)) / 3600000000.0 AS lag_hours
FROM c WHERE (epoch_us(landed_at) - epoch_us(captured_tz)) / 3600000000.0 > 24
"""

ORACLE_SQL.update({"source_latest_dates": SOURCE_LATEST_DATES_SQL, "late_landings": LATE_LANDINGS_SQL})

OUTBOX_HISTORY_SQL = """
SELECT log_id, portfolio_id, as_of, CAST(row_number() OVER w AS INT) AS version, written_at, subject, message,
       (row_number() OVER w = 1 OR subject <> lag(subject) OVER w OR message <> lag(message) OVER w) AS changed,
       (lead(log_id) OVER w IS NULL) AS is_current
FROM outbox_log WINDOW w AS (PARTITION BY portfolio_id, as_of ORDER BY written_at, log_id)
"""

ORACLE_SQL["report_outbox_history"] = OUTBOX_HISTORY_SQL
