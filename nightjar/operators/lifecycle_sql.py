"""The same results in DuckDB SQL: retention, activation and attribution."""

from __future__ import annotations

SIGNUP_RETENTION_SQL = """
WITH members AS (SELECT DISTINCT user_id, dt FROM subscriptions WHERE user_id IS NOT NULL),
due AS (
  SELECT user_id, dt, CAST(k AS INTEGER) AS week
  FROM members, range(1, 200) AS r(k) WHERE dt + CAST(7 * k - 1 AS INTEGER) <= DATE '2024-12-31'),
marked AS (
  SELECT *, EXISTS (SELECT 1 FROM plays p WHERE p.user_id = due.user_id
    AND p.dt BETWEEN due.dt + 7 * (week - 1) AND due.dt + 7 * week - 1) AS retained
  FROM due)
SELECT CAST(date_trunc('month', dt) AS DATE) AS signup_month, week, count(*) AS due_members,
  count(*) FILTER (retained) AS retained_members, count(*) FILTER (retained) / count(*) AS retention
FROM marked GROUP BY ALL
"""

CAMPAIGN_PLAYBACK_ATTRIBUTION_SQL = """
WITH opens AS (
  SELECT DISTINCT event_id, user_id, event_time, campaign_name FROM messages
  WHERE user_id IS NOT NULL AND event_name IN ('users_messages_email_open', 'users_messages_pushnotification_open')),
numbered AS (SELECT *, row_number() OVER () AS n FROM plays WHERE user_id IS NOT NULL AND content_start_time IS NOT NULL),
credited AS (
  SELECT p.n, any_value(p.playback_ms) AS ms, max_by(struct_pack(c := o.campaign_name), (o.event_time, o.event_id)) AS campaign
  FROM numbered p JOIN opens o ON o.user_id = p.user_id AND o.event_time <= p.content_start_time
    AND o.event_time >= p.content_start_time - INTERVAL 24 HOUR
  GROUP BY p.n),
totals AS (SELECT campaign_name, count(DISTINCT event_id) AS opens, count(DISTINCT user_id) AS openers FROM opens GROUP BY 1),
sums AS (SELECT campaign.c AS campaign, count(*) AS n, sum(ms) AS ms FROM credited GROUP BY 1)
SELECT campaign_name, opens, openers, coalesce(n, 0) AS credited_plays, CAST(coalesce(ms, 0) / 60000 AS DOUBLE) AS credited_minutes
FROM totals LEFT JOIN sums ON campaign IS NOT DISTINCT FROM campaign_name
"""

ONBOARDING_ACTIVATION_SQL = """
WITH cohort AS (
  SELECT user_id, dt AS s, least(dt + 7, max(coalesce(paid_subscription_end_date, free_trial_end_date))) AS e
  FROM subscriptions WHERE user_id IS NOT NULL GROUP BY user_id, dt
  HAVING max(coalesce(paid_subscription_end_date, free_trial_end_date)) IS NOT NULL),
p AS (
  SELECT c.user_id, s, count(*) FILTER (playback_ms > 10000) AS qualified_plays, CAST(min(dt - s) AS INTEGER) AS first_play_day
  FROM cohort c JOIN plays l ON l.user_id = c.user_id AND l.dt BETWEEN s AND e GROUP BY ALL),
a AS (
  SELECT c.user_id, s, count(*) FILTER (lower(event_type) = 'search performed') AS searches,
    count(*) FILTER (lower(event_type) = 'content complete') AS content_completes,
    count(DISTINCT session_id) FILTER (session_id <> -1) AS sessions
  FROM cohort c JOIN app_events l ON l.user_id = c.user_id AND l.client_dt BETWEEN s AND e AND l.dt - s <= 7 GROUP BY ALL),
m AS (
  SELECT c.user_id, s, count(DISTINCT campaign_name) AS campaigns,
    count(*) FILTER (event_name = 'users_messages_inappmessage_impression') AS inapp_impressions
  FROM cohort c JOIN messages l ON l.user_id = c.user_id AND l.dt BETWEEN s AND e GROUP BY ALL)
SELECT user_id, s AS signup_date, coalesce(qualified_plays, 0) AS qualified_plays, first_play_day, coalesce(searches, 0) AS searches,
  coalesce(content_completes, 0) AS content_completes, coalesce(sessions, 0) AS sessions, coalesce(campaigns, 0) AS campaigns,
  coalesce(inapp_impressions, 0) AS inapp_impressions
FROM p FULL JOIN a USING (user_id, s) FULL JOIN m USING (user_id, s)
"""
