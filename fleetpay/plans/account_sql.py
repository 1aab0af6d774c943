"""Reference SQL (DuckDB) for account jobs, for their tests. See :mod:`fleetpay.plans.reference_sql`."""

from fleetpay.plans.reference_sql import LEDGER_CTES

# Pay due less payments, month by month, with the balance carried forward.
SETTLED_ACCOUNTS_SQL = LEDGER_CTES + """, made AS (
  SELECT partner_id, period, CASE WHEN count(*) = count(amount) THEN sum(amount) END AS paid, count(*) AS lines
  FROM (SELECT DISTINCT * FROM payroll_payments) GROUP BY partner_id, period
), months AS (
  SELECT coalesce(c.partner_id, m.partner_id) AS partner_id, coalesce(c.period, m.period) AS period,
    CASE WHEN c.sheet_id IS NULL THEN 0 ELSE c.total_payout END AS due,
    CASE WHEN m.lines IS NULL THEN 0 ELSE m.paid END AS paid
  FROM current_ledger AS c FULL JOIN made AS m ON m.partner_id = c.partner_id AND m.period = c.period
)
SELECT a.partner_id, a.period, any_value(a.due), any_value(a.paid), any_value(a.due - a.paid),
  coalesce(sum(b.due - b.paid), 0), count(*) FILTER (b.due - b.paid IS NULL)
FROM months AS a JOIN months AS b ON b.partner_id = a.partner_id AND b.period <= a.period
GROUP BY a.partner_id, a.period
"""

# Components that differ from the month before, largest change first.
PAY_CHANGES_SQL = LEDGER_CTES + """, parts AS (
  UNPIVOT (SELECT partner_id, period, fixed_salary_pay, delivery_pay, distance_pay, shift_bonus, peak_bonus, damage_penalty,
    late_penalty, advance_deduction FROM current_ledger WHERE status <> 'error')
  ON fixed_salary_pay, delivery_pay, distance_pay, shift_bonus, peak_bonus, damage_penalty, late_penalty, advance_deduction
  INTO NAME component VALUE amount
)
SELECT partner_id, period, component,
  row_number() OVER (PARTITION BY partner_id, period ORDER BY abs(n.amount - o.amount) DESC, list_position(
    ['fixed_salary_pay', 'delivery_pay', 'distance_pay', 'shift_bonus', 'peak_bonus', 'damage_penalty', 'late_penalty'], component) NULLS LAST),
  o.amount, n.amount, n.amount - o.amount
FROM parts AS n JOIN (SELECT partner_id, CAST(period + INTERVAL 1 MONTH AS DATE) AS period, component, amount FROM parts) AS o
  USING (partner_id, period, component)
WHERE n.amount <> o.amount
"""

# Sheets that each rule prices, and their pay.
RULE_COVERAGE_SQL = LEDGER_CTES + """, firsts AS (
  SELECT category, min(rule_id) AS rule_id, min_by(rate, rule_id) AS rate FROM rules WHERE rate IS NOT NULL GROUP BY category
), paid AS (SELECT * FROM current_ledger WHERE status <> 'error'),
uses AS (
  SELECT z.rule_id, deliveries * z.zone_rate AS pay FROM paid JOIN zone_rates AS z ON z.zone = paid.zone WHERE deliveries > 0
  UNION ALL SELECT rule_id, distance_km * rate FROM paid, firsts WHERE category = 'Kilometer Payout' AND distance_km > 0
  UNION ALL SELECT rule_id, rate FROM paid, firsts WHERE category = 'Daily Bonus' AND shift_hours > 0
  UNION ALL SELECT rule_id, peak_deliveries * rate FROM paid, firsts WHERE category = 'Peak Hour Bonus' AND peak_deliveries > 0
  UNION ALL SELECT rule_id, -damaged_items * rate FROM paid, firsts WHERE category = 'Damage or Loss' AND damaged_items > 0
  UNION ALL SELECT rule_id, -rate FROM paid, firsts WHERE category = 'Late Reporting' AND late_minutes > 0
)
SELECT r.rule_id, category, condition_text, amount_text, count(u.rule_id), coalesce(sum(pay), 0)
FROM payout_rules AS r LEFT JOIN uses AS u ON u.rule_id = r.rule_id
GROUP BY r.rule_id, category, condition_text, amount_text
"""
