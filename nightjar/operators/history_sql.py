"""The same results in DuckDB SQL: features along the calendar, visits, and subscriptions over time."""

from __future__ import annotations

from nightjar.operators.features_sql import app_sql, engagement_sql

ENGAGEMENT_FOR_EVERY_DAY_SQL = f"""
WITH days AS (SELECT CAST(d AS DATE) AS snapshot_date FROM range(DATE '2024-01-01', DATE '2025-01-01', INTERVAL 1 DAY) AS r(d))
SELECT user_id, snapshot_date,
  {engagement_sql('last28d_')}
FROM plays JOIN days ON dt BETWEEN snapshot_date - 28 AND snapshot_date - 1
WHERE user_id IS NOT NULL
GROUP BY ALL
"""

ACTIVE_USER_ROLLUP_SQL = """
WITH days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2024-01-01', DATE '2025-01-01', INTERVAL 1 DAY) AS r(d)),
marked AS (
  SELECT DISTINCT user_id, dt, content_type, CASE
    WHEN hour(content_start_time AT TIME ZONE 'UTC') IN (22, 23, 0, 1, 2, 3) THEN 'latenight'
    WHEN hour(content_start_time AT TIME ZONE 'UTC') < 9 THEN 'earlymorning'
    WHEN hour(content_start_time AT TIME ZONE 'UTC') < 12 THEN 'latemorning'
    WHEN hour(content_start_time AT TIME ZONE 'UTC') < 17 THEN 'afternoon'
    WHEN hour(content_start_time AT TIME ZONE 'UTC') < 22 THEN 'evening' END AS daypart
  FROM plays WHERE user_id IS NOT NULL)
SELECT day, grouping(content_type) = 1 AS all_content_types, content_type, grouping(daypart) = 1 AS all_dayparts, daypart,
  count(DISTINCT user_id) FILTER (dt = day) AS daily_users,
  count(DISTINCT user_id) FILTER (dt >= day - 6) AS weekly_users,
  count(DISTINCT user_id) AS monthly_users
FROM marked JOIN days ON dt BETWEEN day - 27 AND day
GROUP BY day, CUBE (content_type, daypart)
"""

APP_SESSIONS_SQL = """
WITH activities AS (
  SELECT DISTINCT user_id, event_time AS s, event_time AS e, event_id AS id, 0 AS play FROM app_events
  UNION ALL
  SELECT DISTINCT user_id, content_start_time, content_start_time + to_milliseconds(greatest(coalesce(playback_ms, 0), 0)), play_id, 1 FROM plays),
placed AS (
  SELECT *, max(e) OVER (PARTITION BY user_id ORDER BY s, play, id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest
  FROM activities WHERE user_id IS NOT NULL AND s IS NOT NULL),
numbered AS (
  SELECT *, count(*) FILTER (latest IS NULL OR s > latest + INTERVAL 30 MINUTE) OVER (PARTITION BY user_id ORDER BY s, play, id ROWS UNBOUNDED PRECEDING) AS n
  FROM placed)
SELECT user_id, min(s) AT TIME ZONE 'UTC' AS session_start, max(e) AT TIME ZONE 'UTC' AS session_end, count(*) FILTER (play = 0) AS app_events, count(*) FILTER (play = 1) AS plays
FROM numbered GROUP BY user_id, n
"""

SUBSCRIPTION_SURVIVAL_SQL = """
WITH best AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, dt ORDER BY coalesce(paid_subscription_end_date, free_trial_end_date) DESC NULLS LAST,
    paid_subscription_start_date DESC NULLS LAST, free_trial_start_date DESC NULLS LAST, free_trial_end_date DESC NULLS LAST, paid_subscription_end_date DESC NULLS LAST) AS n
  FROM subscriptions WHERE user_id IS NOT NULL),
periods AS (
  SELECT free_trial_start_date IS NOT NULL AS had_trial, paid_subscription_end_date <= DATE '2024-12-31' AS over,
    least(paid_subscription_end_date, DATE '2024-12-31') - paid_subscription_start_date AS days
  FROM best WHERE n = 1 AND paid_subscription_start_date <= DATE '2024-12-31' AND paid_subscription_end_date >= paid_subscription_start_date),
ends AS (SELECT DISTINCT had_trial, days FROM periods WHERE over),
counted AS (
  SELECT e.had_trial, CAST(e.days AS INTEGER) AS days, count(*) AS at_risk, count(*) FILTER (p.over AND p.days = e.days) AS ended
  FROM ends e JOIN periods p ON p.had_trial = e.had_trial AND p.days >= e.days GROUP BY ALL)
SELECT *, product(1 - ended / at_risk) OVER (PARTITION BY had_trial ORDER BY days) AS survival FROM counted
"""

SUBSCRIBER_MOVEMENT_SQL = """
WITH months AS (SELECT CAST(m AS DATE) AS month, last_day(m) AS closes FROM range(DATE '2023-01-01', DATE '2025-01-01', INTERVAL 1 MONTH) AS r(m)),
paid AS (SELECT user_id, paid_subscription_start_date AS s, paid_subscription_end_date AS e FROM subscriptions WHERE user_id IS NOT NULL AND paid_subscription_start_date <= paid_subscription_end_date),
marked AS (
  SELECT month, user_id, bool_or(month - 1 BETWEEN s AND e) AS opened, bool_or(closes BETWEEN s AND e) AS closed, bool_or(s < month) AS before
  FROM months CROSS JOIN paid GROUP BY ALL)
SELECT month, count(*) FILTER (opened) AS opening, count(*) FILTER (closed AND NOT before) AS joined,
  count(*) FILTER (closed AND NOT opened AND before) AS returned, count(*) FILTER (opened AND NOT closed) AS lost, count(*) FILTER (closed) AS closing
FROM months LEFT JOIN marked USING (month) GROUP BY month
"""

LATE_EVENT_REPAIR_SQL = f"""
WITH cohort AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, paid_subscription_end_date ORDER BY dt DESC NULLS LAST, free_trial_start_date DESC NULLS LAST,
      free_trial_end_date DESC NULLS LAST, paid_subscription_start_date DESC NULLS LAST) AS n
    FROM subscriptions WHERE user_id IS NOT NULL AND paid_subscription_end_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31')
  WHERE n = 1)
SELECT c.user_id, c.free_trial_start_date, c.free_trial_end_date, c.paid_subscription_start_date, c.paid_subscription_end_date,
  'day' || CAST(c.paid_subscription_end_date - a.client_dt AS VARCHAR) AS days_until_cancel,
  {app_sql('')},
  count(*) FILTER (a.dt > c.paid_subscription_end_date) AS late_rows
FROM app_events a JOIN cohort c ON a.user_id = c.user_id
WHERE a.client_dt BETWEEN c.paid_subscription_end_date - 56 AND c.paid_subscription_end_date
GROUP BY ALL
"""
