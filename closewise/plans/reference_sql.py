"""Reference SQL for DuckDB: what the queries of single facts return, one statement per query.

Each statement reads the raw tables, registered as views under their feed
names, for the default report month (202505).  Reports made of several facts
are tested against worked-out values instead.
"""

from __future__ import annotations

M = 202505

# ---------------------------------------------------------------- conformed facts

_TXN = """
acct AS (SELECT DISTINCT account_code FROM gl_postings WHERE account_code IS NOT NULL),
acct_line AS (
  SELECT a.account_code, arg_min(r.funding_id, r.rule_order * 1000 + r.funding_id) AS funding_id
  FROM acct a JOIN account_rules r
    ON (r.account_code IS NOT NULL AND r.account_code = a.account_code)
    OR (r.account_code IS NULL AND r.account_prefix IS NOT NULL
        AND starts_with(CAST(a.account_code AS VARCHAR), r.account_prefix))
  GROUP BY a.account_code),
txn AS (
  SELECT g.entry_id, g.transaction_date, g.posted_at, g.analysis_code,
         CAST(year(g.transaction_date) * 100 + month(g.transaction_date) + 200 AS INTEGER) AS month_key,
         g.account_code, g.amount, ar.area_id AS area_key,
         CAST(COALESCE(l.funding_id, -1) AS INTEGER) AS funding_id
  FROM gl_postings g
  LEFT JOIN areas ar ON ar.area_code = CASE WHEN length(g.analysis_code) >= 9 THEN
        CASE WHEN substr(g.analysis_code, 9, 1) = '0' THEN 'A' ELSE substr(g.analysis_code, 9, 1) END END
  LEFT JOIN acct_line l ON l.account_code = g.account_code)"""

_KPI = """
sheets AS (SELECT * FROM loan_sheet0 UNION ALL SELECT * FROM loan_sheet1 UNION ALL SELECT * FROM loan_sheet2),
kpi AS (
  SELECT CAST(s.kpi_month + 200 AS INTEGER) AS month_key, s.pos_cde, s.pos_city, s.application_id,
         s.outstanding_principal, CAST(s.write_off_month + 200 AS INTEGER) AS write_off_month,
         s.write_off_balance_principal, s.psdn, CAST(COALESCE(s.max_bucket, 1) AS INTEGER) AS max_bucket,
         p.area_key
  FROM sheets s LEFT JOIN provinces p ON p.city_name = s.pos_city)"""

_ASM = """
asm AS (
  SELECT s.*, CAST(s.month_key + 200 AS INTEGER) AS month_key_shifted, a.area_id AS area_key
  FROM scorecard_feed s LEFT JOIN areas a ON a.area_name = s.area_name AND a.area_id <> 0)"""

CONFORM_LEDGER_SQL = f"""WITH {_TXN}
SELECT entry_id, month_key, account_code, amount, area_key, funding_id FROM txn"""

CONFORM_LOANS_SQL = f"""WITH {_KPI}
SELECT * FROM kpi"""

CONFORM_SCORECARD_SQL = f"""WITH {_ASM}
SELECT * EXCLUDE (month_key, month_key_shifted), month_key_shifted AS month_key FROM asm"""

UNION_SHEETS_SQL = """SELECT * FROM loan_sheet0 UNION ALL SELECT * FROM loan_sheet1 UNION ALL SELECT * FROM loan_sheet2"""

MONTH_KEY_SQL = """SELECT entry_id, transaction_date,
  CAST(year(transaction_date) * 100 + month(transaction_date) + 200 AS INTEGER) AS month_key FROM gl_postings"""

DECODE_AREA_SQL = """SELECT g.entry_id, g.analysis_code, c.area_code, a.area_id AS area_key
FROM gl_postings g
CROSS JOIN LATERAL (SELECT CASE WHEN length(g.analysis_code) >= 9 THEN
   CASE WHEN substr(g.analysis_code, 9, 1) = '0' THEN 'A' ELSE substr(g.analysis_code, 9, 1) END END AS area_code) c
LEFT JOIN areas a ON a.area_code = c.area_code"""

CLASSIFY_ACCOUNTS_SQL = f"""WITH {_TXN}
SELECT entry_id, account_code, funding_id FROM txn"""

MAP_CITY_TO_AREA_SQL = """WITH sheets AS (SELECT * FROM loan_sheet0 UNION ALL SELECT * FROM loan_sheet1
                        UNION ALL SELECT * FROM loan_sheet2)
SELECT s.pos_city, p.area_key, COUNT(*) AS row_count
FROM sheets s LEFT JOIN provinces p ON p.city_name = s.pos_city
GROUP BY s.pos_city, p.area_key"""

# ---------------------------------------------------------------- dimensions

DIM_AREA_SQL = """SELECT area_id, area_code, area_name, area_id = 0 AS is_head_office FROM areas"""

DIM_CITY_SQL = """SELECT p.city_id, p.city_name, p.area_key, a.area_code, a.area_name
FROM provinces p LEFT JOIN areas a ON a.area_id = p.area_key"""

DIM_REPORT_LINE_SQL = """SELECT *, CASE funding_parent_id WHEN 1 THEN 1 WHEN 2 THEN 4 WHEN 3 THEN 7 WHEN 4 THEN 8
  WHEN 5 THEN 9 WHEN 6 THEN 5 WHEN 7 THEN 3 END AS parent_line FROM report_lines"""

DIM_DATE_SQL = """SELECT DISTINCT transaction_date AS date_id, CAST(day(transaction_date) AS INTEGER) AS day,
  CAST(month(transaction_date) AS INTEGER) AS month, CAST(year(transaction_date) AS INTEGER) AS year,
  CAST(quarter(transaction_date) AS INTEGER) AS quarter,
  CAST(year(transaction_date) * 100 + month(transaction_date) AS INTEGER) AS month_key
FROM gl_postings WHERE transaction_date IS NOT NULL"""

DIM_STAFF_SQL = """SELECT CAST(row_number() OVER (ORDER BY s.sm_email COLLATE "binary", s.sm_id) AS INTEGER) AS staff_key,
  s.sm_id, s.sm_name, s.sm_email, s.area_key, a.area_code
FROM staff_roster s LEFT JOIN areas a ON a.area_id = s.area_key"""

# ---------------------------------------------------------------- ledger

LEDGER_TO_DATE_SQL = f"""WITH {_TXN}
SELECT {M} AS month_key, funding_id, area_key, CAST(SUM(amount) AS DOUBLE) AS value
FROM txn WHERE month_key <= {M} AND funding_id > 0 GROUP BY funding_id, area_key"""

MONTHLY_MOVEMENTS_SQL = f"""WITH {_TXN}
SELECT month_key, funding_id, area_key, CAST(SUM(amount) AS DECIMAL(38,2)) AS amount, COUNT(*) AS rows
FROM txn WHERE month_key IS NOT NULL AND funding_id > 0 GROUP BY month_key, funding_id, area_key"""

LATE_POSTINGS_SQL = f"""WITH {_TXN}
SELECT month_key, funding_id, area_key, COUNT(*) AS late_rows,
  CAST(SUM(amount) AS DECIMAL(38,2)) AS late_amount,
  CAST(MAX(date_diff('day', transaction_date, CAST(posted_at AS DATE))) AS INTEGER) AS max_delay_days
FROM txn
WHERE transaction_date IS NOT NULL
  AND posted_at >= CAST(date_trunc('month', transaction_date) + INTERVAL 1 MONTH + INTERVAL 5 DAY AS TIMESTAMP)
GROUP BY month_key, funding_id, area_key"""

RESTATEMENT_DIFF_SQL = f"""WITH {_TXN},
now_v AS (SELECT funding_id, area_key, SUM(amount) AS v FROM txn
          WHERE month_key <= {M} AND funding_id > 0 GROUP BY ALL),
close_v AS (SELECT funding_id, area_key, SUM(amount) AS v FROM txn
            WHERE month_key <= {M} AND funding_id > 0 AND posted_at < TIMESTAMP '2023-06-06 00:00:00' GROUP BY ALL)
SELECT COALESCE(n.funding_id, c.funding_id) AS funding_id, COALESCE(n.area_key, c.area_key) AS area_key,
  COALESCE(CAST(c.v AS DOUBLE), 0) AS value_at_close, COALESCE(CAST(n.v AS DOUBLE), 0) AS value_now,
  COALESCE(CAST(n.v AS DOUBLE), 0) - COALESCE(CAST(c.v AS DOUBLE), 0) AS difference
FROM now_v n FULL OUTER JOIN close_v c
  ON n.funding_id = c.funding_id AND n.area_key IS NOT DISTINCT FROM c.area_key
WHERE COALESCE(n.v, 0) <> COALESCE(c.v, 0)"""

UNMAPPED_ACCOUNTS_SQL = f"""WITH {_TXN}
SELECT account_code, COUNT(*) AS rows, CAST(SUM(amount) AS DECIMAL(38,2)) AS amount,
  MIN(month_key) AS first_month, MAX(month_key) AS last_month
FROM txn WHERE funding_id = -1 GROUP BY account_code"""

LEDGER_DUPLICATES_SQL = """SELECT entry_id, any_value(transaction_date) AS transaction_date,
  any_value(account_code) AS account_code, COUNT(*) AS copies,
  CAST(any_value(amount) * (COUNT(*) - 1) AS DECIMAL(38,2)) AS extra_amount
FROM gl_postings GROUP BY entry_id HAVING COUNT(*) > 1"""

LOAN_DUPLICATES_SQL = """WITH sheets AS (SELECT * FROM loan_sheet0 UNION ALL SELECT * FROM loan_sheet1
                        UNION ALL SELECT * FROM loan_sheet2)
SELECT application_id, kpi_month, COUNT(*) AS copies,
  COUNT(DISTINCT (kpi_month, pos_cde, pos_city, application_id, outstanding_principal, write_off_month,
                  write_off_balance_principal, psdn, max_bucket)) AS versions,
  CAST(SUM(outstanding_principal) - MIN(outstanding_principal) AS DECIMAL(38,2)) AS extra_principal
FROM sheets GROUP BY application_id, kpi_month HAVING COUNT(*) > 1"""

# ---------------------------------------------------------------- loan measures

BUCKET_BALANCES_SQL = f"""WITH {_KPI}
SELECT month_key, area_key,
  CAST(SUM(CASE WHEN max_bucket = 1 THEN outstanding_principal END) AS DOUBLE) AS debt_grp1,
  CAST(SUM(CASE WHEN max_bucket = 2 THEN outstanding_principal END) AS DOUBLE) AS debt_grp2,
  CAST(SUM(CASE WHEN max_bucket BETWEEN 2 AND 5 THEN outstanding_principal END) AS DOUBLE) AS debt_grp2_5,
  CAST(SUM(outstanding_principal) AS DOUBLE) AS debt_all
FROM kpi WHERE month_key <= {M} GROUP BY month_key, area_key"""

MONTHLY_WRITE_OFFS_SQL = f"""WITH {_KPI}
SELECT month_key, area_key, CAST(SUM(write_off_balance_principal) AS DOUBLE) AS total_wo
FROM kpi WHERE month_key <= {M} AND write_off_month = month_key GROUP BY month_key, area_key"""

PRIOR_WRITE_OFFS_SQL = f"""WITH {_KPI},
e AS (SELECT month_key, area_key, SUM(write_off_balance_principal) AS wo,
        LAG(SUM(write_off_balance_principal), 1, 0) OVER (PARTITION BY area_key ORDER BY month_key) AS prior_wo
      FROM kpi WHERE month_key <= {M} AND write_off_month = month_key GROUP BY month_key, area_key)
SELECT month_key, area_key, CAST(wo AS DOUBLE) AS total_wo, CAST(prior_wo AS DOUBLE) AS prior_wo FROM e"""


# ---------------------------------------------------------------- quality

UNRANKED_MANAGERS_SQL = f"""WITH {_ASM},
cnt AS (SELECT email, COUNT(*) AS n FROM scorecard_feed WHERE email IS NOT NULL GROUP BY email),
roster AS (SELECT DISTINCT sm_email FROM staff_roster WHERE sm_email IS NOT NULL),
tagged AS (
  SELECT k.email, k.area_name,
    CASE WHEN k.email IS NULL THEN 'null_email' WHEN c.n > 1 THEN 'repeated_email'
         WHEN k.area_key IS NULL THEN 'unknown_area' END AS reason,
    r.sm_email IS NOT NULL AS on_roster
  FROM asm k LEFT JOIN cnt c ON c.email = k.email LEFT JOIN roster r ON r.sm_email = k.email)
SELECT email, area_name, reason, on_roster FROM tagged WHERE reason IS NOT NULL"""

ROSTER_GAPS_SQL = """WITH r AS (SELECT sm_email AS email, COUNT(*) AS n FROM staff_roster WHERE sm_email IS NOT NULL
                   GROUP BY sm_email),
s AS (SELECT email, COUNT(*) AS n FROM scorecard_feed WHERE email IS NOT NULL GROUP BY email)
SELECT r.email, 'roster_only' AS source, r.n AS rows FROM r WHERE r.email NOT IN (SELECT email FROM s)
UNION ALL
SELECT s.email, 'scorecard_only', s.n FROM s WHERE s.email NOT IN (SELECT email FROM r)"""

DRIVER_COVERAGE_SQL = f"""WITH {_KPI},
grid AS (SELECT m.month_key, a.area_id AS area_key
         FROM (SELECT unnest([202501, 202502, 202503, 202504, 202505]) AS month_key) m
         JOIN areas a ON a.area_id <> 0),
cell AS (SELECT month_key, area_key, COUNT(*) AS n, COUNT(CASE WHEN max_bucket = 1 THEN 1 END) AS n1,
           COUNT(CASE WHEN max_bucket = 2 THEN 1 END) AS n2,
           COUNT(CASE WHEN write_off_month = month_key THEN 1 END) AS nw
         FROM kpi GROUP BY ALL)
SELECT g.month_key, g.area_key, COALESCE(c.n1 > 0, FALSE) AS has_grp1, COALESCE(c.n2 > 0, FALSE) AS has_grp2,
  COALESCE(c.nw > 0, FALSE) AS has_same_month_wo,
  COALESCE(c.n1 > 0 AND c.n2 > 0 AND c.nw > 0, FALSE) AS survives, COALESCE(c.n, 0) AS loan_rows
FROM grid g LEFT JOIN cell c ON c.month_key = g.month_key AND c.area_key = g.area_key"""

QUARANTINE_LEDGER_SQL = f"""WITH {_TXN}
SELECT entry_id, transaction_date, account_code, analysis_code, amount,
  CASE WHEN transaction_date IS NULL THEN 'null_date' WHEN account_code IS NULL THEN 'null_account'
       WHEN amount IS NULL THEN 'null_amount' WHEN area_key IS NULL THEN 'unknown_area'
       WHEN funding_id = -1 THEN 'unmapped_account' END AS reason
FROM txn
WHERE transaction_date IS NULL OR account_code IS NULL OR amount IS NULL OR area_key IS NULL OR funding_id = -1"""

BUCKET_MIX_SQL = f"""WITH {_KPI},
mix AS (SELECT month_key, area_key, max_bucket, SUM(outstanding_principal) AS p, COUNT(*) AS rows
        FROM kpi WHERE area_key IS NOT NULL GROUP BY ALL)
SELECT month_key, area_key, max_bucket, CAST(p AS DOUBLE) AS principal,
  CAST(p AS DOUBLE) / NULLIF(CAST(SUM(p) OVER (PARTITION BY month_key, area_key) AS DOUBLE), 0) AS share, rows
FROM mix"""


VALIDATE_FEEDS_SQL = f"""WITH {_TXN}, {_KPI}, {_ASM},
gl_rep AS (SELECT n, amount FROM (SELECT entry_id, transaction_date, account_code, analysis_code, amount, posted_at,
             memo, COUNT(*) AS n FROM gl_postings GROUP BY ALL)),
loan_rep AS (SELECT n, outstanding_principal FROM (SELECT *, COUNT(*) AS n FROM (SELECT * FROM sheets) GROUP BY ALL)),
email_rep AS (SELECT email, COUNT(*) AS n FROM scorecard_feed WHERE email IS NOT NULL GROUP BY email)
SELECT 'gl_postings' AS feed, 'rows' AS check_name, COUNT(*) AS failing_rows,
  CAST(SUM(amount) AS DECIMAL(38,2)) AS total_amount FROM txn
UNION ALL SELECT 'gl_postings', 'null_date', COUNT(*), CAST(SUM(amount) AS DECIMAL(38,2)) FROM txn
  WHERE transaction_date IS NULL
UNION ALL SELECT 'gl_postings', 'null_account', COUNT(*), CAST(SUM(amount) AS DECIMAL(38,2)) FROM txn
  WHERE account_code IS NULL
UNION ALL SELECT 'gl_postings', 'null_amount', COUNT(*), CAST(SUM(amount) AS DECIMAL(38,2)) FROM txn
  WHERE amount IS NULL
UNION ALL SELECT 'gl_postings', 'unknown_area', COUNT(*), CAST(SUM(amount) AS DECIMAL(38,2)) FROM txn
  WHERE area_key IS NULL
UNION ALL SELECT 'gl_postings', 'unmapped_account', COUNT(*), CAST(SUM(amount) AS DECIMAL(38,2)) FROM txn
  WHERE account_code IS NOT NULL AND funding_id = -1
UNION ALL SELECT 'gl_postings', 'repeated_row', COALESCE(SUM(n - 1), 0),
  CAST(SUM(amount * (n - 1)) AS DECIMAL(38,2)) FROM gl_rep
UNION ALL SELECT 'loan_sheets', 'rows', COUNT(*), CAST(SUM(outstanding_principal) AS DECIMAL(38,2)) FROM kpi
UNION ALL SELECT 'loan_sheets', 'unknown_city', COUNT(*), CAST(SUM(outstanding_principal) AS DECIMAL(38,2))
  FROM kpi WHERE area_key IS NULL
UNION ALL SELECT 'loan_sheets', 'null_principal', COUNT(*), CAST(SUM(outstanding_principal) AS DECIMAL(38,2))
  FROM kpi WHERE outstanding_principal IS NULL
UNION ALL SELECT 'loan_sheets', 'repeated_row', COALESCE(SUM(n - 1), 0),
  CAST(SUM(outstanding_principal * (n - 1)) AS DECIMAL(38,2)) FROM loan_rep
UNION ALL SELECT 'scorecard_feed', 'rows', COUNT(*), NULL FROM scorecard_feed
UNION ALL SELECT 'scorecard_feed', 'null_email', COUNT(*), NULL FROM scorecard_feed WHERE email IS NULL
UNION ALL SELECT 'scorecard_feed', 'repeated_email', COALESCE(SUM(n), 0), NULL FROM email_rep WHERE n > 1
UNION ALL SELECT 'scorecard_feed', 'unknown_area_name', COUNT(*), NULL FROM asm WHERE area_key IS NULL
UNION ALL SELECT 'staff_roster', 'rows', COUNT(*), NULL FROM staff_roster
UNION ALL SELECT 'staff_roster', 'unknown_area', COUNT(*), NULL FROM staff_roster
  WHERE area_key IS NULL OR area_key NOT IN (SELECT area_id FROM areas WHERE area_id <> 0)"""


PREPARE_FACTS_SQL = """SELECT 'fact_txn' AS table_name, (SELECT COUNT(*) FROM gl_postings) AS row_count
UNION ALL SELECT 'fact_kpi', (SELECT COUNT(*) FROM loan_sheet0) + (SELECT COUNT(*) FROM loan_sheet1)
  + (SELECT COUNT(*) FROM loan_sheet2)
UNION ALL SELECT 'kpi_asm', (SELECT COUNT(*) FROM scorecard_feed)"""


HEADCOUNT_BY_MONTH_SQL = """WITH ends(month_key, until) AS (VALUES
  (202501, TIMESTAMP '2023-02-01'), (202502, TIMESTAMP '2023-03-01'), (202503, TIMESTAMP '2023-04-01'),
  (202504, TIMESTAMP '2023-05-01'), (202505, TIMESTAMP '2023-06-01')),
latest AS (
  SELECT e.month_key, r.area_key FROM ends e JOIN staff_roster r ON r.rec_created_dt < e.until
  QUALIFY row_number() OVER (PARTITION BY e.month_key, r.sm_email ORDER BY r.rec_created_dt DESC, r.sm_id DESC) = 1),
company AS (SELECT e.month_key, count(l.month_key) AS n FROM ends e LEFT JOIN latest l USING (month_key) GROUP BY 1)
SELECT month_key, 0 AS area_key, n AS amount_sm, 0.0 AS ratio_sm FROM company
UNION ALL
SELECT l.month_key, l.area_key, count(*), count(*)::DOUBLE / c.n FROM latest l JOIN company c USING (month_key)
WHERE l.area_key IN (SELECT area_id FROM areas WHERE area_id > 0) GROUP BY 1, 2, c.n"""

LEDGER_AS_KNOWN_SQL = f"""WITH {_TXN},
kept AS (SELECT *, CAST(posted_at AS DATE) AS known_on FROM txn WHERE funding_id > 0 AND month_key IS NOT NULL),
days AS (
  SELECT DISTINCT k.known_on, m.month_key, k.funding_id, k.area_key
  FROM kept k JOIN (SELECT DISTINCT month_key FROM kept) m ON k.month_key <= m.month_key)
SELECT d.known_on, d.month_key, d.funding_id, d.area_key, sum(k.amount) AS amount
FROM days d JOIN kept k ON k.funding_id = d.funding_id AND k.area_key IS NOT DISTINCT FROM d.area_key
  AND k.month_key <= d.month_key AND k.known_on <= d.known_on
GROUP BY ALL"""

CLOSED_MONTH_ALERTS_SQL = f"""WITH {_TXN},
once AS (SELECT DISTINCT * FROM txn WHERE funding_id > 0 AND month_key IS NOT NULL),
closes(report_month, until) AS (VALUES
  (202501, TIMESTAMP '2023-02-06'), (202502, TIMESTAMP '2023-03-06'), (202503, TIMESTAMP '2023-04-06'),
  (202504, TIMESTAMP '2023-05-06'), (202505, TIMESTAMP '2023-06-06')),
parts AS (
  SELECT report_month, funding_id, area_key, CASE WHEN posted_at >= until THEN posted_at END AS late_at, COALESCE(sum(amount), 0) AS amount
  FROM once JOIN closes ON month_key <= report_month GROUP BY ALL),
moved AS (
  SELECT *, sum(amount) OVER (PARTITION BY report_month, funding_id, area_key ORDER BY late_at) AS moved
  FROM parts WHERE late_at IS NOT NULL),
first AS (
  SELECT * FROM moved WHERE abs(moved) > 100000
  QUALIFY row_number() OVER (PARTITION BY report_month, funding_id, area_key ORDER BY late_at) = 1)
SELECT f.report_month AS month_key, f.funding_id, f.area_key, f.late_at AS alert_at, COALESCE(c.amount, 0) AS closed_amount, f.moved
FROM first f LEFT JOIN parts c ON c.late_at IS NULL AND c.report_month = f.report_month AND c.funding_id = f.funding_id
  AND c.area_key IS NOT DISTINCT FROM f.area_key"""

REPAIR_PROVINCE_NAMES_SQL = """WITH loans AS (
  SELECT pos_city FROM loan_sheet0 UNION ALL SELECT pos_city FROM loan_sheet1 UNION ALL SELECT pos_city FROM loan_sheet2),
names AS (
  SELECT pos_city, count(*) AS loan_rows, trim(regexp_replace(replace(strip_accents(lower(pos_city)), 'đ', 'd'), '\\s+', ' ', 'g')) AS name
  FROM loans WHERE pos_city IS NOT NULL AND pos_city NOT IN (SELECT city_name FROM provinces) GROUP BY 1),
near AS (
  SELECT n.pos_city, p.city_name, p.area_key, levenshtein(n.name,
           trim(regexp_replace(replace(strip_accents(lower(p.city_name)), 'đ', 'd'), '\\s+', ' ', 'g'))) AS changes
  FROM names n CROSS JOIN provinces p),
nearest AS (
  SELECT pos_city, min(city_name) AS city_name, min(area_key) AS area_key, min(changes) AS changes
  FROM (SELECT *, min(changes) OVER (PARTITION BY pos_city) AS least FROM near)
  WHERE changes = least AND changes <= 1 GROUP BY pos_city HAVING count(*) = 1)
SELECT n.pos_city, p.city_name, p.area_key, CAST(p.changes AS INTEGER) AS changes, n.loan_rows
FROM names n LEFT JOIN nearest p USING (pos_city)"""

DIM_AND_FACT_QUERIES = {
    "union_sheets": UNION_SHEETS_SQL,
    "dim_area": DIM_AREA_SQL,
    "dim_city": DIM_CITY_SQL,
    "dim_report_line": DIM_REPORT_LINE_SQL,
    "dim_date": DIM_DATE_SQL,
    "dim_staff": DIM_STAFF_SQL,
    "month_key": MONTH_KEY_SQL,
    "decode_area": DECODE_AREA_SQL,
    "classify_accounts": CLASSIFY_ACCOUNTS_SQL,
    "conform_ledger": CONFORM_LEDGER_SQL,
    "map_city_to_area": MAP_CITY_TO_AREA_SQL,
    "conform_loans": CONFORM_LOANS_SQL,
    "conform_scorecard": CONFORM_SCORECARD_SQL,
}

BY_QUERY = {
    **DIM_AND_FACT_QUERIES,
    "ledger_to_date": LEDGER_TO_DATE_SQL,
    "bucket_balances": BUCKET_BALANCES_SQL,
    "monthly_write_offs": MONTHLY_WRITE_OFFS_SQL,
    "prior_write_offs": PRIOR_WRITE_OFFS_SQL,
    "monthly_movements": MONTHLY_MOVEMENTS_SQL,
    "late_postings": LATE_POSTINGS_SQL,
    "restatement_diff": RESTATEMENT_DIFF_SQL,
    "ledger_duplicates": LEDGER_DUPLICATES_SQL,
    "loan_duplicates": LOAN_DUPLICATES_SQL,
    "unmapped_accounts": UNMAPPED_ACCOUNTS_SQL,
    "unranked_managers": UNRANKED_MANAGERS_SQL,
    "roster_gaps": ROSTER_GAPS_SQL,
    "driver_coverage": DRIVER_COVERAGE_SQL,
    "quarantine_ledger": QUARANTINE_LEDGER_SQL,
    "validate_feeds": VALIDATE_FEEDS_SQL,
    "bucket_mix": BUCKET_MIX_SQL,
    "headcount_by_month": HEADCOUNT_BY_MONTH_SQL,
    "ledger_as_known": LEDGER_AS_KNOWN_SQL,
    "repair_province_names": REPAIR_PROVINCE_NAMES_SQL,
    # The published end states of the publishing and streaming jobs.
    "prepare_facts": PREPARE_FACTS_SQL,
    "replace_table": CONFORM_LEDGER_SQL,
    "ledger_stream_ingest": CONFORM_LEDGER_SQL,
    "loan_stream_ingest": CONFORM_LOANS_SQL,
    "streaming_ledger_totals": MONTHLY_MOVEMENTS_SQL,
    "closed_month_alerts": CLOSED_MONTH_ALERTS_SQL,
}
