"""The same results in DuckDB SQL: subscription cleaning and matured cohorts."""

from __future__ import annotations

SUBSCRIPTION_DEDUPE_SQL = """
WITH ranked AS (
  SELECT *,
    row_number() OVER (PARTITION BY user_id, dt ORDER BY
      coalesce(paid_subscription_end_date, free_trial_end_date) DESC NULLS LAST,
      paid_subscription_start_date DESC NULLS LAST, free_trial_start_date DESC NULLS LAST,
      free_trial_end_date DESC NULLS LAST, paid_subscription_end_date DESC NULLS LAST) AS rn,
    count(*) OVER (PARTITION BY user_id, dt) AS source_rows
  FROM subscriptions WHERE user_id IS NOT NULL)
SELECT user_id, dt, free_trial_start_date, free_trial_end_date, paid_subscription_start_date,
  paid_subscription_end_date, source_rows
FROM ranked WHERE rn = 1
"""

# Run day 2024-11-24: signups of 2024-10-27 (28 days) and 2024-11-17 (7 days),
# and paid ends of 2024-11-23.
MATURED_COHORTS_SQL = """
WITH first_n AS (
  SELECT user_id, dt FROM subscriptions
  WHERE user_id IS NOT NULL
  GROUP BY user_id, dt
  HAVING max(coalesce(paid_subscription_end_date, free_trial_end_date)) IS NOT NULL)
SELECT 'first_n' AS cohort, CAST(28 AS INTEGER) AS horizon_days, DATE '2024-10-27' AS anchor_date, user_id
FROM first_n WHERE dt = DATE '2024-10-27'
UNION ALL
SELECT 'first_n', CAST(7 AS INTEGER), DATE '2024-11-17', user_id FROM first_n WHERE dt = DATE '2024-11-17'
UNION ALL
SELECT DISTINCT 'last_n', CAST(56 AS INTEGER), DATE '2024-11-23', user_id FROM subscriptions
WHERE user_id IS NOT NULL AND paid_subscription_end_date = DATE '2024-11-23'
"""
