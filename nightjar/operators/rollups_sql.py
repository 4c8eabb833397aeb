"""The same results in DuckDB SQL: whole-log rollups and audits."""

from __future__ import annotations

from nightjar.operators.features_sql import app_sql, engagement_sql, messages_sql

DAILY_ENGAGEMENT_ROLLUP_SQL = f"""
SELECT user_id, dt, {engagement_sql('', 'daily_')}
FROM plays WHERE user_id IS NOT NULL GROUP BY user_id, dt
"""

DAILY_ON_TIME_APP_EVENTS_SQL = f"""
SELECT user_id, client_dt, {app_sql('')}
FROM app_events WHERE user_id IS NOT NULL AND dt - client_dt <= 3 GROUP BY user_id, client_dt
"""

DAILY_MESSAGE_COUNTS_SQL = f"""
SELECT user_id, dt, {messages_sql()}
FROM messages WHERE user_id IS NOT NULL GROUP BY user_id, dt
"""

ACTIVITY_CALENDAR_SQL = """
WITH p AS (SELECT user_id, dt AS day, count(*) AS n FROM plays WHERE user_id IS NOT NULL GROUP BY ALL),
a AS (SELECT user_id, client_dt AS day, count(*) AS n FROM app_events WHERE user_id IS NOT NULL GROUP BY ALL),
m AS (SELECT user_id, dt AS day, count(*) AS n FROM messages WHERE user_id IS NOT NULL GROUP BY ALL)
SELECT user_id, day, coalesce(p.n, 0) AS plays, coalesce(a.n, 0) AS app_events, coalesce(m.n, 0) AS messages
FROM p FULL OUTER JOIN a USING (user_id, day) FULL OUTER JOIN m USING (user_id, day)
"""

USER_ID_SPELLING_VARIANTS_SQL = """
WITH ids AS (
  SELECT user_id FROM plays UNION ALL SELECT user_id FROM subscriptions
  UNION ALL SELECT user_id FROM app_events UNION ALL SELECT user_id FROM messages),
raw AS (SELECT user_id, count(*) AS n FROM ids WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT upper(trim(user_id, ' ')) AS normalized_id, list_sort(list(user_id)) AS spellings, sum(n)::BIGINT AS row_count
FROM raw GROUP BY 1 HAVING count(*) >= 2
"""

EVENT_TYPE_CATALOG_SQL = """
SELECT event_type, lower(event_type) AS lower_event_type, count(*) AS row_count, count(DISTINCT user_id) AS users,
  CASE lower(event_type)
    WHEN 'app start' THEN 'app_starts' WHEN 'email opens' THEN 'email_opens'
    WHEN 'email clicks' THEN 'email_clicks' WHEN 'button clickthrough' THEN 'button_clickthroughs'
    WHEN 'subscription amended' THEN 'subscription_amended' WHEN 'survey start' THEN 'survey_starts'
    ELSE CASE WHEN lower(event_type) LIKE '%viewed%tab%screenview%' THEN 'tab_screen'
              WHEN lower(event_type) LIKE '%viewed%screenview%' THEN 'screen' END
  END AS feature
FROM app_events GROUP BY event_type
"""

TRAILING_PLAYBACK_BY_CATEGORY_SQL = """
WITH g AS (
  SELECT user_id, content_type, count(*) AS plays, sum(playback_ms) AS ms FROM plays
  WHERE dt BETWEEN DATE '2024-09-03' AND DATE '2024-09-30' AND user_id IS NOT NULL GROUP BY ALL)
SELECT user_id, DATE '2024-10-01' AS snapshot_date, content_type, plays, ms / 60000.0::DOUBLE AS playback_minutes,
  ms::DOUBLE / nullif(sum(ms) OVER (PARTITION BY user_id), 0)::DOUBLE AS playback_share
FROM g
"""

LATE_EVENT_IMPACT_SQL = """
WITH ranked AS (
  SELECT user_id, dt AS signup_date, coalesce(paid_subscription_end_date, free_trial_end_date) AS window_end,
    row_number() OVER (PARTITION BY user_id, dt ORDER BY
      coalesce(paid_subscription_end_date, free_trial_end_date) DESC NULLS LAST,
      paid_subscription_start_date DESC NULLS LAST, free_trial_start_date DESC NULLS LAST,
      free_trial_end_date DESC NULLS LAST, paid_subscription_end_date DESC NULLS LAST) AS rn
  FROM subscriptions WHERE user_id IS NOT NULL),
cohort AS (SELECT * FROM ranked WHERE rn = 1 AND window_end IS NOT NULL)
SELECT c.signup_date, count(*) AS late_rows, count(DISTINCT a.user_id) AS late_users
FROM app_events a JOIN cohort c ON a.user_id = c.user_id
WHERE a.client_dt BETWEEN c.signup_date AND least(c.signup_date + 28, c.window_end)
  AND a.dt - c.signup_date > 28
GROUP BY c.signup_date
"""

INPUT_QUALITY_REPORT_SQL = """
WITH p AS (
  SELECT count(*) AS total,
    count(*) FILTER (WHERE user_id IS NULL) AS null_user,
    count(*) FILTER (WHERE user_id IS NOT NULL AND NOT starts_with(upper(user_id), 'USER')) AS no_prefix,
    count(*) FILTER (WHERE content_type IS NOT NULL AND content_type NOT IN ('wakeup', 'course', 'sleepcast',
      'meditation', 'wind down', 'sleep music', 'mindful activity', 'soundscape', 'workout', 'focus music'))
      AS unknown_content_type,
    count(*) FILTER (WHERE playback_ms IS NULL OR playback_ms < 0) AS bad_playback,
    count(*) FILTER (WHERE duration_ms IS NULL OR duration_ms = 0) AS bad_duration,
    count(*) FILTER (WHERE content_percentage_consumed IS NULL OR content_percentage_consumed < 0
      OR content_percentage_consumed > 100) AS bad_percentage,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM plays)) AS repeated
  FROM plays),
s AS (
  SELECT count(*) AS total,
    count(*) FILTER (WHERE user_id IS NULL) AS null_user,
    count(*) FILTER (WHERE paid_subscription_end_date IS NULL AND free_trial_end_date IS NULL) AS no_end,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM subscriptions)) AS repeated,
    (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM subscriptions WHERE user_id IS NOT NULL
      GROUP BY user_id, dt HAVING count(*) > 1)) AS shared_signup
  FROM subscriptions),
a AS (
  SELECT count(*) AS total,
    count(*) FILTER (WHERE user_id IS NULL) AS null_user,
    count(*) FILTER (WHERE dt > client_dt) AS late,
    count(*) FILTER (WHERE dt < client_dt) AS early,
    count(*) FILTER (WHERE abs(dt - client_dt) > 30) AS bad_clock,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM app_events)) AS repeated
  FROM app_events),
m AS (
  SELECT count(*) AS total,
    count(*) FILTER (WHERE user_id IS NULL) AS null_user,
    count(*) FILTER (WHERE event_name IS NULL OR event_name NOT IN ('users_messages_email_delivery',
      'users_messages_email_open', 'users_messages_email_click', 'users_messages_email_unsubscribe',
      'users_messages_pushnotification_send', 'users_messages_pushnotification_open')) AS unknown_event_name,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM messages)) AS repeated
  FROM messages)
SELECT 'plays' AS table_name, check_name, CAST(bad_rows AS BIGINT) AS bad_rows, CAST(total AS BIGINT) AS total_rows
FROM (UNPIVOT p ON null_user, no_prefix, unknown_content_type, bad_playback, bad_duration, bad_percentage, repeated
  INTO NAME check_name VALUE bad_rows)
UNION ALL
SELECT 'subscriptions', check_name, CAST(bad_rows AS BIGINT), CAST(total AS BIGINT)
FROM (UNPIVOT s ON null_user, no_end, repeated, shared_signup INTO NAME check_name VALUE bad_rows)
UNION ALL
SELECT 'app_events', check_name, CAST(bad_rows AS BIGINT), CAST(total AS BIGINT)
FROM (UNPIVOT a ON null_user, late, early, bad_clock, repeated INTO NAME check_name VALUE bad_rows)
UNION ALL
SELECT 'messages', check_name, CAST(bad_rows AS BIGINT), CAST(total AS BIGINT)
FROM (UNPIVOT m ON null_user, unknown_event_name, repeated INTO NAME check_name VALUE bad_rows)
"""
