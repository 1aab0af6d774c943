"""Reference SQL (DuckDB) stating what each query returns, for tests of the Spark jobs.

Each statement runs over views named after the tables (delivery_sheets,
payout_rules, hubs, payroll_payments) and returns the same rows as the
Spark job of the same name. They share one prefix of CTEs that types the
sheets, picks current submissions and prices them.
"""

# Typed sheets, current submissions and the priced ledger, as CTEs.
LEDGER_CTES = r"""WITH
cells AS (
  SELECT sheet_id, partner_id, period, submitted_at,
    CASE WHEN name IS NULL OR trim(name, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) = '' OR trim(name, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) IN ('NA', 'N/A', 'n/a', 'NULL', 'null', 'nan', 'NaN', '-nan', '-NaN', 'None', '<NA>', '#N/A', '#NA') THEN NULL ELSE name END AS name,
    CASE WHEN hub_code IS NULL OR trim(hub_code, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) = '' OR trim(hub_code, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) IN ('NA', 'N/A', 'n/a', 'NULL', 'null', 'nan', 'NaN', '-nan', '-NaN', 'None', '<NA>', '#N/A', '#NA') THEN NULL ELSE hub_code END AS hub_code,
    CASE WHEN zone IS NULL OR trim(zone, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) = '' OR trim(zone, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) IN ('NA', 'N/A', 'n/a', 'NULL', 'null', 'nan', 'NaN', '-nan', '-NaN', 'None', '<NA>', '#N/A', '#NA') THEN NULL ELSE zone END AS zone,
    CASE WHEN package_type IS NULL OR trim(package_type, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) = '' OR trim(package_type, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) IN ('NA', 'N/A', 'n/a', 'NULL', 'null', 'nan', 'NaN', '-nan', '-NaN', 'None', '<NA>', '#N/A', '#NA') THEN NULL ELSE package_type END AS package_type,
    CASE WHEN remarks IS NULL OR trim(remarks, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) = '' OR trim(remarks, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) IN ('NA', 'N/A', 'n/a', 'NULL', 'null', 'nan', 'NaN', '-nan', '-NaN', 'None', '<NA>', '#N/A', '#NA') THEN NULL ELSE remarks END AS remarks,
    CASE WHEN trim(deliveries, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) = '' OR trim(deliveries, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) IN ('NA', 'N/A', 'n/a', 'NULL', 'null', 'nan', 'NaN', '-nan', '-NaN', 'None', '<NA>', '#N/A', '#NA') THEN NULL ELSE trim(deliveries, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) END AS p_deliveries,
    CASE WHEN trim(distance_km, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) = '' OR trim(distance_km, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) IN ('NA', 'N/A', 'n/a', 'NULL', 'null', 'nan', 'NaN', '-nan', '-NaN', 'None', '<NA>', '#N/A', '#NA') THEN NULL ELSE trim(distance_km, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) END AS p_distance_km,
    CASE WHEN trim(shift_hours, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) = '' OR trim(shift_hours, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) IN ('NA', 'N/A', 'n/a', 'NULL', 'null', 'nan', 'NaN', '-nan', '-NaN', 'None', '<NA>', '#N/A', '#NA') THEN NULL ELSE trim(shift_hours, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) END AS p_shift_hours,
    CASE WHEN trim(rating, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) = '' OR trim(rating, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) IN ('NA', 'N/A', 'n/a', 'NULL', 'null', 'nan', 'NaN', '-nan', '-NaN', 'None', '<NA>', '#N/A', '#NA') THEN NULL ELSE trim(rating, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) END AS p_rating,
    CASE WHEN trim(peak_deliveries, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) = '' OR trim(peak_deliveries, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) IN ('NA', 'N/A', 'n/a', 'NULL', 'null', 'nan', 'NaN', '-nan', '-NaN', 'None', '<NA>', '#N/A', '#NA') THEN NULL ELSE trim(peak_deliveries, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) END AS p_peak_deliveries,
    CASE WHEN trim(undelivered, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) = '' OR trim(undelivered, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) IN ('NA', 'N/A', 'n/a', 'NULL', 'null', 'nan', 'NaN', '-nan', '-NaN', 'None', '<NA>', '#N/A', '#NA') THEN NULL ELSE trim(undelivered, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) END AS p_undelivered,
    CASE WHEN trim(damaged_items, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) = '' OR trim(damaged_items, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) IN ('NA', 'N/A', 'n/a', 'NULL', 'null', 'nan', 'NaN', '-nan', '-NaN', 'None', '<NA>', '#N/A', '#NA') THEN NULL ELSE trim(damaged_items, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) END AS p_damaged_items,
    CASE WHEN trim(late_minutes, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) = '' OR trim(late_minutes, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) IN ('NA', 'N/A', 'n/a', 'NULL', 'null', 'nan', 'NaN', '-nan', '-NaN', 'None', '<NA>', '#N/A', '#NA') THEN NULL ELSE trim(late_minutes, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) END AS p_late_minutes,
    CASE WHEN trim(advance, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) = '' OR trim(advance, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) IN ('NA', 'N/A', 'n/a', 'NULL', 'null', 'nan', 'NaN', '-nan', '-NaN', 'None', '<NA>', '#N/A', '#NA') THEN NULL ELSE trim(advance, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) END AS p_advance,
    CASE WHEN trim(fixed_salary, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) = '' OR trim(fixed_salary, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) IN ('NA', 'N/A', 'n/a', 'NULL', 'null', 'nan', 'NaN', '-nan', '-NaN', 'None', '<NA>', '#N/A', '#NA') THEN NULL ELSE trim(fixed_salary, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)) END AS p_fixed_salary
  FROM (SELECT DISTINCT * FROM delivery_sheets) AS d
),
parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(p_deliveries, '-?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(p_deliveries, '^(-?[0-9]+)', 1) AS BIGINT) END AS v_deliveries,
    CASE WHEN regexp_full_match(p_distance_km, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(p_distance_km AS DECIMAL(12,2)) END AS v_distance_km,
    CASE WHEN regexp_full_match(p_shift_hours, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(p_shift_hours AS DECIMAL(12,2)) END AS v_shift_hours,
    CASE WHEN regexp_full_match(p_rating, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(p_rating AS DECIMAL(12,2)) END AS v_rating,
    CASE WHEN regexp_full_match(p_peak_deliveries, '-?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(p_peak_deliveries, '^(-?[0-9]+)', 1) AS BIGINT) END AS v_peak_deliveries,
    CASE WHEN regexp_full_match(p_undelivered, '-?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(p_undelivered, '^(-?[0-9]+)', 1) AS BIGINT) END AS v_undelivered,
    CASE WHEN regexp_full_match(p_damaged_items, '-?[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(p_damaged_items, '^(-?[0-9]+)', 1) AS BIGINT) END AS v_damaged_items,
    CASE WHEN regexp_full_match(p_late_minutes, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(p_late_minutes AS DECIMAL(12,2)) END AS v_late_minutes,
    CASE WHEN regexp_full_match(p_advance, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(p_advance AS DECIMAL(18,2)) END AS v_advance,
    CASE WHEN regexp_full_match(p_fixed_salary, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(p_fixed_salary AS DECIMAL(18,2)) END AS v_fixed_salary
  FROM cells
),
typed AS (
  SELECT sheet_id,
    partner_id,
    name,
    hub_code,
    zone,
    period,
    submitted_at,
    v_deliveries AS deliveries,
    v_distance_km AS distance_km,
    v_shift_hours AS shift_hours,
    v_rating AS rating,
    v_peak_deliveries AS peak_deliveries,
    v_undelivered AS undelivered,
    package_type,
    v_damaged_items AS damaged_items,
    v_late_minutes AS late_minutes,
    v_advance AS advance,
    v_fixed_salary AS fixed_salary,
    remarks,
    list_filter([
      CASE WHEN p_deliveries IS NOT NULL AND v_deliveries IS NULL THEN 'deliveries' END,
      CASE WHEN p_distance_km IS NOT NULL AND v_distance_km IS NULL THEN 'distance_km' END,
      CASE WHEN p_shift_hours IS NOT NULL AND v_shift_hours IS NULL THEN 'shift_hours' END,
      CASE WHEN p_rating IS NOT NULL AND v_rating IS NULL THEN 'rating' END,
      CASE WHEN p_peak_deliveries IS NOT NULL AND v_peak_deliveries IS NULL THEN 'peak_deliveries' END,
      CASE WHEN p_undelivered IS NOT NULL AND v_undelivered IS NULL THEN 'undelivered' END,
      CASE WHEN p_damaged_items IS NOT NULL AND v_damaged_items IS NULL THEN 'damaged_items' END,
      CASE WHEN p_late_minutes IS NOT NULL AND v_late_minutes IS NULL THEN 'late_minutes' END,
      CASE WHEN p_advance IS NOT NULL AND v_advance IS NULL THEN 'advance' END,
      CASE WHEN p_fixed_salary IS NOT NULL AND v_fixed_salary IS NULL THEN 'fixed_salary' END
    ], lambda x: x IS NOT NULL) AS bad_fields
  FROM parsed
),

versions AS (
  SELECT *,
    row_number() OVER (PARTITION BY partner_id, period ORDER BY submitted_at DESC NULLS LAST, sheet_id DESC) = 1 AS is_current,
    count(*) OVER (PARTITION BY partner_id, period) AS versions
  FROM typed
),
rules AS (
  SELECT *, TRY_CAST(regexp_extract(amount_text, '₹([0-9]+)', 1) AS BIGINT) AS rate FROM payout_rules
),
zone_rates AS (
  SELECT z.zone, min_by(r.rule_id, r.rule_id) AS rule_id, coalesce(min_by(r.rate, r.rule_id), 0) AS zone_rate
  FROM (SELECT DISTINCT zone FROM typed WHERE zone IS NOT NULL) AS z
  LEFT JOIN (SELECT * FROM rules WHERE category = 'Delivery Payout' AND rate IS NOT NULL) AS r
    ON contains(r.condition_text, z.zone)
  GROUP BY z.zone
),
priced AS (
  SELECT v.*,
    CASE WHEN v.zone IS NOT NULL THEN coalesce(z.zone_rate, 0) END AS zone_rate,
    v.zone IS NULL OR len(list_intersect(v.bad_fields, ['deliveries', 'distance_km', 'shift_hours', 'peak_deliveries', 'damaged_items', 'late_minutes', 'advance', 'fixed_salary'])) > 0 AS is_error
  FROM versions AS v LEFT JOIN zone_rates AS z ON v.zone = z.zone
),
amounts AS (
  SELECT *,
    CASE WHEN is_error THEN NULL WHEN fixed_salary > 0 THEN CAST(fixed_salary AS DECIMAL(18,2)) ELSE CAST(0 AS DECIMAL(18,2)) END AS fixed_salary_pay,
    CASE WHEN is_error THEN NULL WHEN deliveries > 0 AND zone_rate > 0 THEN CAST(deliveries * zone_rate AS DECIMAL(18,2)) ELSE CAST(0 AS DECIMAL(18,2)) END AS delivery_pay,
    CASE WHEN is_error THEN NULL WHEN distance_km > 0 THEN CAST(distance_km * 3 AS DECIMAL(18,2)) ELSE CAST(0 AS DECIMAL(18,2)) END AS distance_pay,
    CASE WHEN is_error THEN NULL WHEN shift_hours > 0 THEN CAST(100 AS DECIMAL(18,2)) ELSE CAST(0 AS DECIMAL(18,2)) END AS shift_bonus,
    CASE WHEN is_error THEN NULL WHEN peak_deliveries > 0 THEN CAST(peak_deliveries * 5 AS DECIMAL(18,2)) ELSE CAST(0 AS DECIMAL(18,2)) END AS peak_bonus,
    CASE WHEN is_error THEN NULL WHEN damaged_items > 0 THEN CAST(-100 * damaged_items AS DECIMAL(18,2)) ELSE CAST(0 AS DECIMAL(18,2)) END AS damage_penalty,
    CASE WHEN is_error THEN NULL WHEN late_minutes > 0 THEN CAST(-100 AS DECIMAL(18,2)) ELSE CAST(0 AS DECIMAL(18,2)) END AS late_penalty,
    CASE WHEN is_error THEN NULL WHEN advance > 0 THEN CAST(-advance AS DECIMAL(18,2)) ELSE CAST(0 AS DECIMAL(18,2)) END AS advance_deduction
  FROM priced
),
ledger AS (
  SELECT *,
    CAST(fixed_salary_pay + delivery_pay + distance_pay + shift_bonus + peak_bonus + damage_penalty + late_penalty + advance_deduction AS DECIMAL(18,2)) AS total_payout,
    CASE WHEN is_error THEN 'error'
         WHEN fixed_salary_pay = 0 AND delivery_pay = 0 AND distance_pay = 0 AND shift_bonus = 0 AND peak_bonus = 0
              AND damage_penalty = 0 AND late_penalty = 0 AND advance_deduction = 0 THEN 'no_components'
         ELSE 'ok' END AS status
  FROM amounts
),
current_ledger AS (SELECT * FROM ledger WHERE is_current)
"""

LEDGER_COLUMNS_SQL = """sheet_id, partner_id, period, name, hub_code, zone, is_current, zone_rate,
  fixed_salary_pay, delivery_pay, distance_pay, shift_bonus, peak_bonus, damage_penalty,
  late_penalty, advance_deduction, total_payout, status"""

# Typed distinct sheets.
INGESTED_SHEETS_SQL = LEDGER_CTES + """
SELECT sheet_id, partner_id, name, hub_code, zone, period, submitted_at, deliveries, distance_km,
  shift_hours, rating, peak_deliveries, undelivered, package_type, damaged_items, late_minutes,
  advance, fixed_salary, remarks, bad_fields
FROM typed
"""

# The rule sheet with parsed rates.
RULE_RATES_SQL = """
SELECT rule_id, category, condition_text, amount_text, notes,
  TRY_CAST(regexp_extract(amount_text, '₹([0-9]+)', 1) AS BIGINT) AS rate
FROM payout_rules
"""

# One current sheet per partner and month.
CURRENT_SHEETS_SQL = LEDGER_CTES + """
SELECT partner_id, period, sheet_id, name, hub_code, zone, submitted_at, deliveries, distance_km,
  shift_hours, rating, peak_deliveries, undelivered, package_type, damaged_items, late_minutes,
  advance, fixed_salary, remarks, bad_fields, versions
FROM versions WHERE is_current
"""

# The payout ledger of every distinct sheet.
PAYOUT_LEDGER_SQL = LEDGER_CTES + "SELECT " + LEDGER_COLUMNS_SQL + " FROM ledger"

# Which rule and rate each typed zone text gets.
ZONE_RATES_SQL = LEDGER_CTES + """
SELECT z.zone, z.rule_id, z.zone_rate, count(*) AS sheets
FROM zone_rates AS z JOIN typed AS t ON t.zone = z.zone
GROUP BY z.zone, z.rule_id, z.zone_rate
"""

# Labels of final amounts.
AMOUNT_LABELS_SQL = LEDGER_CTES + """
SELECT sheet_id, total_payout,
  CASE WHEN status <> 'error' THEN coalesce(name, 'Unknown') || ': Final Amount = ₹' || CAST(total_payout AS VARCHAR)
       || CASE WHEN total_payout < 0 THEN ' (Negative value indicates net deduction)' ELSE '' END END AS label,
  CASE WHEN status <> 'error' THEN total_payout < 0 END AS net_deduction
FROM current_ledger
"""

# Undelivered items per typed zone.
UNDELIVERED_BY_ZONE_SQL = LEDGER_CTES + """
SELECT zone, count(*) AS sheets, sum(deliveries) AS deliveries, sum(undelivered) AS undelivered,
  CASE WHEN sum(deliveries) + sum(undelivered) <> 0
       THEN CAST(sum(undelivered) AS DOUBLE) / CAST(sum(deliveries) + sum(undelivered) AS DOUBLE) END AS undelivered_share
FROM versions WHERE is_current GROUP BY zone
"""

# Monthly payout per hub.
HUB_PERIOD_PAYOUT_SQL = LEDGER_CTES + """
SELECT l.hub_code, l.period, h.hub_name, h.zone AS official_zone, count(*) AS sheets,
  count(DISTINCT l.partner_id) AS partners, count(*) FILTER (WHERE status = 'error') AS error_rows,
  CAST(coalesce(sum(total_payout) FILTER (WHERE status <> 'error'), 0) AS DECIMAL(28,2)) AS total_payout,
  avg(CAST(total_payout AS DOUBLE)) FILTER (WHERE status <> 'error') AS avg_payout
FROM current_ledger AS l LEFT JOIN hubs AS h ON l.hub_code = h.hub_code
GROUP BY l.hub_code, l.period, h.hub_name, h.zone
"""

# Earnings per partner over all months.
PARTNER_EARNINGS_SQL = LEDGER_CTES + """
SELECT partner_id, count(*) AS months, count(*) FILTER (WHERE status = 'error') AS error_months,
  CAST(coalesce(sum(total_payout) FILTER (WHERE status <> 'error'), 0) AS DECIMAL(28,2)) AS total_earned,
  min(period) AS first_period, max(period) AS last_period, arg_max({'n': name}, period).n AS latest_name
FROM current_ledger GROUP BY partner_id
"""

# Deductions per hub and month.
PENALTIES_BY_HUB_SQL = LEDGER_CTES + """
SELECT hub_code, period, count(*) AS sheets,
  count(*) FILTER (WHERE damage_penalty <> 0) AS damage_sheets, CAST(sum(damage_penalty) AS DECIMAL(28,2)) AS damage_total,
  count(*) FILTER (WHERE late_penalty <> 0) AS late_sheets, CAST(sum(late_penalty) AS DECIMAL(28,2)) AS late_total,
  CAST(sum(advance_deduction) AS DECIMAL(28,2)) AS advance_total
FROM current_ledger WHERE status IN ('ok', 'no_components') GROUP BY hub_code, period
"""

# Advances recovered per partner.
ADVANCE_EXPOSURE_SQL = LEDGER_CTES + """
SELECT partner_id, CAST(sum(-advance_deduction) AS DECIMAL(28,2)) AS advance_total,
  CAST(sum(fixed_salary_pay + delivery_pay + distance_pay + shift_bonus + peak_bonus) AS DECIMAL(28,2)) AS credit_total,
  count(*) FILTER (WHERE advance_deduction <> 0) AS months_with_advance,
  count(*) FILTER (WHERE total_payout < 0) AS negative_months
FROM current_ledger WHERE status = 'ok' GROUP BY partner_id
HAVING count(*) FILTER (WHERE advance_deduction <> 0) > 0
"""

# Pay, deliveries and lateness per rating band.
RATING_BANDS_SQL = LEDGER_CTES + """
SELECT CASE WHEN rating >= 1 AND rating <= 5 THEN CAST(floor(rating) AS INTEGER) END AS band, count(*) AS sheets,
  avg(CAST(total_payout AS DOUBLE)) AS avg_total_payout, avg(CAST(deliveries AS DOUBLE)) AS avg_deliveries,
  avg(CAST(late_minutes AS DOUBLE)) AS avg_late_minutes
FROM current_ledger WHERE status = 'ok' GROUP BY 1
"""

# Package types per official zone.
PACKAGE_MIX_SQL = LEDGER_CTES + """
SELECT zone, package, sheets, deliveries, CAST(sheets AS DOUBLE) / sum(sheets) OVER (PARTITION BY zone) AS share
FROM (
  SELECT h.zone AS zone, lower(trim(c.package_type)) AS package, count(*) AS sheets,
    coalesce(sum(c.deliveries), 0) AS deliveries
  FROM versions AS c JOIN hubs AS h ON c.hub_code = h.hub_code
  WHERE c.is_current GROUP BY 1, 2
) AS p
"""

# Lateness of monthly sheets per hub.
LATE_SUBMISSIONS_SQL = LEDGER_CTES + """
SELECT hub_code, period, count(*) AS submissions,
  count(*) FILTER (WHERE lateness > 15) AS late_submissions,
  count(*) FILTER (WHERE submitted_at IS NULL) AS untimed, max(lateness) AS max_lateness_days
FROM (SELECT hub_code, period, submitted_at,
        datediff('day', CAST(period + INTERVAL 1 MONTH AS DATE), CAST(submitted_at AS DATE)) AS lateness
      FROM typed) AS t
GROUP BY hub_code, period
"""

# Pay change from the previous calendar month.
MONTH_OVER_MONTH_SQL = LEDGER_CTES + """
SELECT c.partner_id, c.period, c.total_payout, p.total_payout AS previous_total,
  CAST(c.total_payout - p.total_payout AS DECIMAL(19,2)) AS change,
  CASE WHEN p.total_payout <> 0 THEN CAST(c.total_payout - p.total_payout AS DOUBLE) / abs(CAST(p.total_payout AS DOUBLE)) END AS pct_change
FROM current_ledger AS c
LEFT JOIN current_ledger AS p ON p.partner_id = c.partner_id AND p.period = CAST(c.period - INTERVAL 1 MONTH AS DATE)
"""

# Sheets whose deductions exceed earnings.
NET_DEDUCTIONS_SQL = LEDGER_CTES + """
SELECT sheet_id, partner_id, period, name, total_payout,
  CASE WHEN damage_penalty <= late_penalty AND damage_penalty <= advance_deduction THEN 'damage_penalty'
       WHEN late_penalty <= advance_deduction THEN 'late_penalty' ELSE 'advance_deduction' END AS largest_deduction
FROM current_ledger WHERE total_payout < 0
"""

# Unpayable current sheets per hub, month and column.
ERROR_SHEETS_SQL = LEDGER_CTES + """
SELECT hub_code, period, col AS "column", count(*) AS sheets
FROM (
  SELECT hub_code, period, unnest(list_filter([
    CASE WHEN list_contains(bad_fields, 'deliveries') THEN 'deliveries' END,
    CASE WHEN list_contains(bad_fields, 'distance_km') THEN 'distance_km' END,
    CASE WHEN zone IS NULL THEN 'zone' END,
    CASE WHEN list_contains(bad_fields, 'shift_hours') THEN 'shift_hours' END,
    CASE WHEN list_contains(bad_fields, 'peak_deliveries') THEN 'peak_deliveries' END,
    CASE WHEN list_contains(bad_fields, 'damaged_items') THEN 'damaged_items' END,
    CASE WHEN list_contains(bad_fields, 'late_minutes') THEN 'late_minutes' END,
    CASE WHEN list_contains(bad_fields, 'advance') THEN 'advance' END,
    CASE WHEN list_contains(bad_fields, 'fixed_salary') THEN 'fixed_salary' END
  ], lambda x: x IS NOT NULL)) AS col
  FROM versions WHERE is_current
) AS f
GROUP BY hub_code, period, col
"""

# Current sheets with pay due and no payment at all.
UNPAID_SHEETS_SQL = LEDGER_CTES + """
SELECT sheet_id, partner_id, period, hub_code, total_payout
FROM current_ledger AS l
WHERE status = 'ok' AND total_payout > 0
  AND NOT EXISTS (SELECT 1 FROM payroll_payments AS p WHERE p.partner_id = l.partner_id AND p.period = l.period)
"""

# Totals per payroll batch.
BATCH_TOTALS_SQL = """
SELECT batch_ref, count(*) AS lines, sum(copies - 1) AS repeated_rows,
  count(*) FILTER (WHERE amount IS NULL) AS null_amounts,
  CAST(coalesce(sum(amount), 0) AS DECIMAL(28,2)) AS amount_total,
  count(DISTINCT partner_id) AS partners, min(paid_at) AS first_paid_at, max(paid_at) AS last_paid_at
FROM (SELECT batch_ref, payment_id, any_value(amount) AS amount, any_value(partner_id) AS partner_id,
        min(paid_at) AS paid_at, count(*) AS copies
      FROM payroll_payments GROUP BY batch_ref, payment_id) AS l
GROUP BY batch_ref
"""

# Fleet-wide statistics of each measure.
FLEET_METRICS_SQL = LEDGER_CTES + """
, measures AS (
  SELECT CAST(deliveries AS DOUBLE) AS deliveries, CAST(distance_km AS DOUBLE) AS distance_km,
    CAST(shift_hours AS DOUBLE) AS shift_hours, CAST(rating AS DOUBLE) AS rating,
    CAST(peak_deliveries AS DOUBLE) AS peak_deliveries, CAST(undelivered AS DOUBLE) AS undelivered,
    CAST(damaged_items AS DOUBLE) AS damaged_items, CAST(late_minutes AS DOUBLE) AS late_minutes,
    CAST(advance AS DOUBLE) AS advance, CAST(fixed_salary AS DOUBLE) AS fixed_salary,
    CAST(total_payout AS DOUBLE) AS total_payout
  FROM current_ledger
),
long AS (
SELECT 'deliveries' AS metric, deliveries AS v FROM measures
  UNION ALL SELECT 'distance_km' AS metric, distance_km AS v FROM measures
  UNION ALL SELECT 'shift_hours' AS metric, shift_hours AS v FROM measures
  UNION ALL SELECT 'rating' AS metric, rating AS v FROM measures
  UNION ALL SELECT 'peak_deliveries' AS metric, peak_deliveries AS v FROM measures
  UNION ALL SELECT 'undelivered' AS metric, undelivered AS v FROM measures
  UNION ALL SELECT 'damaged_items' AS metric, damaged_items AS v FROM measures
  UNION ALL SELECT 'late_minutes' AS metric, late_minutes AS v FROM measures
  UNION ALL SELECT 'advance' AS metric, advance AS v FROM measures
  UNION ALL SELECT 'fixed_salary' AS metric, fixed_salary AS v FROM measures
  UNION ALL SELECT 'total_payout' AS metric, total_payout AS v FROM measures
)
SELECT metric, count(v) AS count, sum(v) AS sum, avg(v) AS avg, min(v) AS min, max(v) AS max
FROM long GROUP BY metric
"""

# Best ten partner-months by pay.
TOP_PAY_SQL = LEDGER_CTES + """
SELECT CAST(row_number() OVER (ORDER BY CAST(total_payout AS DOUBLE) DESC NULLS LAST, sheet_id) AS INTEGER) AS position,
  sheet_id, partner_id, period, name, CAST(total_payout AS DOUBLE) AS value
FROM current_ledger
ORDER BY CAST(total_payout AS DOUBLE) DESC NULLS LAST, sheet_id LIMIT 10
"""

# Three best-paid per official zone and month.
TOP_EARNERS_SQL = LEDGER_CTES + """
SELECT zone, period, position, sheet_id, partner_id, name, total_payout FROM (
  SELECT h.zone AS zone, l.period, l.sheet_id, l.partner_id, l.name, l.total_payout,
    CAST(row_number() OVER (PARTITION BY h.zone, l.period ORDER BY l.total_payout DESC, l.sheet_id) AS INTEGER) AS position
  FROM current_ledger AS l JOIN hubs AS h ON l.hub_code = h.hub_code WHERE l.status = 'ok'
) AS r WHERE position <= 3
"""

# Exact percentiles of pay per official zone.
PAY_PERCENTILES_SQL = LEDGER_CTES + """
SELECT h.zone AS zone, count(*) AS sheets, avg(CAST(l.total_payout AS DOUBLE)) AS mean,
  quantile_cont(CAST(l.total_payout AS DOUBLE), 0.1) AS p10, quantile_cont(CAST(l.total_payout AS DOUBLE), 0.25) AS p25,
  quantile_cont(CAST(l.total_payout AS DOUBLE), 0.5) AS p50, quantile_cont(CAST(l.total_payout AS DOUBLE), 0.75) AS p75,
  quantile_cont(CAST(l.total_payout AS DOUBLE), 0.9) AS p90
FROM current_ledger AS l JOIN hubs AS h ON l.hub_code = h.hub_code WHERE l.status = 'ok'
GROUP BY h.zone
"""

# Pay in bands of 5,000 rupees.
PAY_HISTOGRAM_SQL = LEDGER_CTES + """
SELECT CAST(floor(total_payout / 5000) * 5000 AS DECIMAL(18,2)) AS bucket_start, count(*) AS sheets,
  CAST(sum(total_payout) AS DECIMAL(28,2)) AS total
FROM current_ledger WHERE status IN ('ok', 'no_components') GROUP BY 1
"""

# Running pay per partner.
CUMULATIVE_PAY_SQL = LEDGER_CTES + """
SELECT partner_id, period, total_payout,
  CAST(coalesce(sum(total_payout) OVER (PARTITION BY partner_id, year(period) ORDER BY period), 0) AS DECIMAL(28,2)) AS ytd_total,
  CAST(coalesce(sum(total_payout) OVER (PARTITION BY partner_id ORDER BY period), 0) AS DECIMAL(28,2)) AS lifetime_total,
  count(*) OVER (PARTITION BY partner_id ORDER BY period) AS months_so_far
FROM current_ledger
"""

# Pay and deliveries by official zone and package, with all subtotals.
KPI_CUBE_SQL = LEDGER_CTES + """
SELECT h.zone AS zone, lower(trim(l.package_type)) AS package,
  grouping(h.zone) = 1 AS all_zones, grouping(lower(trim(l.package_type))) = 1 AS all_packages,
  count(*) AS sheets, CAST(sum(l.total_payout) AS DECIMAL(28,2)) AS total_payout,
  coalesce(sum(l.deliveries), 0) AS deliveries
FROM current_ledger AS l JOIN hubs AS h ON l.hub_code = h.hub_code WHERE l.status = 'ok'
GROUP BY CUBE (h.zone, lower(trim(l.package_type)))
"""

# Rank within (period, zone) by pay.
PAY_RANKS_SQL = LEDGER_CTES + """
SELECT period, zone, sheet_id, partner_id, name, CAST(total_payout AS DOUBLE) AS value,
  CAST(rank() OVER (PARTITION BY period, zone ORDER BY CAST(total_payout AS DOUBLE) DESC NULLS LAST) AS INTEGER) AS rank
FROM current_ledger
"""

# Pay beside zone and fleet averages.
PAY_COMPARISON_SQL = LEDGER_CTES + """
SELECT sheet_id, partner_id, period, zone, name, value, zone_avg, fleet_avg,
  value - zone_avg AS diff_zone, value - fleet_avg AS diff_fleet
FROM (SELECT sheet_id, partner_id, period, zone, name, CAST(total_payout AS DOUBLE) AS value,
        avg(CAST(total_payout AS DOUBLE)) OVER (PARTITION BY period, zone) AS zone_avg,
        avg(CAST(total_payout AS DOUBLE)) OVER (PARTITION BY period) AS fleet_avg
      FROM current_ledger) AS c
"""

# Average pay per official zone and month with the change.
PAY_TREND_SQL = LEDGER_CTES + """
SELECT zone, period, sheets, avg, avg - lag(avg) OVER (PARTITION BY zone ORDER BY period) AS change
FROM (SELECT h.zone AS zone, l.period, count(*) AS sheets, avg(CAST(l.total_payout AS DOUBLE)) AS avg
      FROM current_ledger AS l JOIN hubs AS h ON l.hub_code = h.hub_code GROUP BY h.zone, l.period) AS t
"""

# Sheets whose typed zone differs from their hub's zone.
HUB_ZONE_MISMATCH_SQL = LEDGER_CTES + """
, all_zone_rates AS (
  SELECT z.zone, coalesce(min_by(r.rate, r.rule_id), 0) AS zone_rate
  FROM (SELECT zone FROM typed WHERE zone IS NOT NULL UNION SELECT zone FROM hubs) AS z
  LEFT JOIN (SELECT * FROM rules WHERE category = 'Delivery Payout' AND rate IS NOT NULL) AS r
    ON contains(r.condition_text, z.zone)
  GROUP BY z.zone
)
SELECT c.sheet_id, c.partner_id, c.period, c.hub_code, c.zone, h.zone AS official_zone,
  t.zone_rate AS typed_rate, o.zone_rate AS official_rate,
  CASE WHEN c.deliveries > 0 THEN c.deliveries * (o.zone_rate - coalesce(t.zone_rate, 0))
       WHEN c.deliveries IS NOT NULL THEN 0 END AS pay_gap
FROM versions AS c JOIN hubs AS h ON c.hub_code = h.hub_code
LEFT JOIN all_zone_rates AS t ON t.zone = c.zone
LEFT JOIN all_zone_rates AS o ON o.zone = h.zone
WHERE c.is_current AND (c.zone IS NULL OR c.zone <> h.zone)
"""

# Months with no sheet between a partner's first and last.
ACTIVITY_GAPS_SQL = LEDGER_CTES + """
SELECT s.partner_id, CAST(m AS DATE) AS missing_period, s.first_period, s.last_period
FROM (SELECT partner_id, min(period) AS first_period, max(period) AS last_period
      FROM versions WHERE is_current GROUP BY partner_id) AS s,
     generate_series(s.first_period, s.last_period, INTERVAL 1 MONTH) AS g(m)
WHERE NOT EXISTS (SELECT 1 FROM versions AS v WHERE v.is_current AND v.partner_id = s.partner_id AND v.period = CAST(m AS DATE))
"""

# Names shared by different partners.
SHARED_NAMES_SQL = """
SELECT name_key, count(DISTINCT partner_id) AS partners,
  list_sort(list_distinct(list(partner_id))) AS partner_ids,
  count(DISTINCT name) AS spellings
FROM (SELECT lower(trim(regexp_replace(name, '\\s+', ' ', 'g'))) AS name_key, partner_id, name
      FROM delivery_sheets WHERE name IS NOT NULL) AS n
GROUP BY name_key HAVING count(DISTINCT partner_id) >= 2
"""

# Per hub: exact rows and distinct partners (the estimate's target).
HUB_PARTNER_COUNTS_SQL = """
SELECT hub_code, count(*) AS rows, count(DISTINCT partner_id) AS partners_estimate
FROM delivery_sheets GROUP BY hub_code
"""
