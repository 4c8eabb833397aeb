"""The same results in DuckDB SQL: the windowed feature families.

Written independently of the DataFrame code from the feature definitions, over
views named ``plays``, ``subscriptions``, ``app_events`` and ``messages``, for
the standard example parameters. Tests run both and compare.
"""

from __future__ import annotations

# Engagement measures; {p} is the column prefix, {d} the infix of the four
# distinct counts ("" or "daily_" or "weekly_").
_HOURS = {
    "latenight": "0, 1, 2, 3, 22, 23",
    "earlymorning": "4, 5, 6, 7, 8",
    "latemorning": "9, 10, 11",
    "afternoon": "12, 13, 14, 15, 16",
    "evening": "17, 18, 19, 20, 21",
}
_TYPES = ["wakeup", "course", "sleepcast", "meditation", "wind down", "sleep music",
          "mindful activity", "soundscape", "workout", "focus music"]


def distinct_sql(p: str = "", d: str = "") -> str:
    return f"""count(DISTINCT content_type) AS {p}distinct_{d}content_types,
  count(DISTINCT content_id) AS {p}distinct_{d}content_titles,
  count(DISTINCT playlist_id) AS {p}distinct_{d}playlists,
  count(DISTINCT device_id) AS {p}distinct_{d}devices"""


def engagement_sql(p: str = "", d: str = "", ratio: bool = True) -> str:
    parts = [
        distinct_sql(p, d),
        f"count(DISTINCT content_start_time) AS {p}content_starts",
        f"sum(playback_ms) / 60000.0::DOUBLE AS {p}playback_minutes",
        f"sum(duration_ms) / 60000.0::DOUBLE AS {p}duration_minutes",
        f"avg(content_percentage_consumed) / 100.0::DOUBLE AS {p}avg_content_percentage_consumed",
    ]
    if ratio:
        parts.append(
            f"sum(playback_ms)::DOUBLE / nullif(sum(duration_ms), 0)::DOUBLE AS {p}content_percentage_consumed"
        )
    for t in _TYPES:
        parts.append(
            f"sum(CASE WHEN content_type = '{t}' THEN playback_ms ELSE 0 END) / 60000.0::DOUBLE "
            f"AS {p}{t.replace(' ', '')}_playback_minutes"
        )
    for name, hours in _HOURS.items():
        parts.append(
            f"sum(CASE WHEN hour(content_start_time AT TIME ZONE 'UTC') IN ({hours}) THEN playback_ms ELSE 0 END)"
            f" / 60000.0::DOUBLE AS {p}{name}_playback_minutes"
        )
    return ",\n  ".join(parts)


def app_sql(p: str = "", email: bool = True) -> str:
    counts = [("app_starts", "app start"), ("email_opens", "email opens"), ("email_clicks", "email clicks"),
              ("button_clickthroughs", "button clickthrough"), ("subscription_amended", "subscription amended"),
              ("survey_starts", "survey start")]
    parts = [
        f"count(*) FILTER (WHERE lower(event_type) = '{e}') AS {p}{n}"
        for n, e in counts
        if email or n not in ("email_opens", "email_clicks")
    ]
    parts.append(f"count(DISTINCT CASE WHEN lower(event_type) = 'app start' THEN client_dt END) AS {p}active_days_app_start")
    parts.append(screens_sql(p))
    return ",\n  ".join(parts)


def screens_sql(p: str = "") -> str:
    return (
        f"count(DISTINCT CASE WHEN lower(event_type) LIKE '%viewed%screenview%' THEN event_type END) "
        f"AS {p}distinct_screens_viewed,\n  "
        f"count(DISTINCT CASE WHEN lower(event_type) LIKE '%viewed%tab%screenview%' THEN event_type END) "
        f"AS {p}distinct_tabs_viewed"
    )


def messages_sql() -> str:
    names = [("emails_received", "email_delivery"), ("emails_opened", "email_open"),
             ("emails_clicked", "email_click"), ("emails_unsubscribed", "email_unsubscribe"),
             ("pushnotifications_received", "pushnotification_send"),
             ("pushnotifications_opened", "pushnotification_open")]
    return ",\n  ".join(
        f"count(*) FILTER (WHERE event_name = 'users_messages_{e}') AS {n}" for n, e in names
    )


TRAILING_ENGAGEMENT_SQL = f"""
SELECT user_id, DATE '2024-10-01' AS snapshot_date,
  {engagement_sql('last28d_')}
FROM plays
WHERE dt BETWEEN DATE '2024-09-03' AND DATE '2024-09-30' AND user_id IS NOT NULL
GROUP BY user_id
"""

TRAILING_EVENTS_SQL = f"""
SELECT user_id, DATE '2024-10-01' AS snapshot_date,
  {app_sql('last28d_')}
FROM app_events
WHERE client_dt BETWEEN DATE '2024-09-03' AND DATE '2024-09-30' AND user_id IS NOT NULL
GROUP BY user_id
"""

# Signup cohort of 2024-01-02: one row per user, latest end first.
_SIGNUP_COHORT = """
ranked AS (
  SELECT user_id, dt AS signup_date, free_trial_start_date, free_trial_end_date,
    paid_subscription_start_date, paid_subscription_end_date,
    coalesce(paid_subscription_end_date, free_trial_end_date) AS window_end,
    row_number() OVER (PARTITION BY user_id ORDER BY
      coalesce(paid_subscription_end_date, free_trial_end_date) DESC NULLS LAST,
      paid_subscription_start_date DESC NULLS LAST, free_trial_start_date DESC NULLS LAST,
      free_trial_end_date DESC NULLS LAST, paid_subscription_end_date DESC NULLS LAST) AS rn
  FROM subscriptions WHERE dt = DATE '2024-01-02' AND user_id IS NOT NULL
),
cohort AS (SELECT * FROM ranked WHERE rn = 1 AND window_end IS NOT NULL)
"""

_FIRST_KEYS = """c.user_id, c.signup_date, c.free_trial_start_date, c.free_trial_end_date,
  c.paid_subscription_start_date, c.paid_subscription_end_date"""

FIRST_N_DAILY_ENGAGEMENT_SQL = f"""
WITH {_SIGNUP_COHORT}
SELECT {_FIRST_KEYS}, 'day' || CAST(p.dt - c.signup_date AS VARCHAR) AS days_from_signup,
  {engagement_sql('', 'daily_')}
FROM plays p JOIN cohort c ON p.user_id = c.user_id
WHERE p.dt BETWEEN c.signup_date AND least(c.signup_date + 28, c.window_end)
GROUP BY ALL
"""

FIRST_N_WEEKLY_ENGAGEMENT_SQL = f"""
WITH {_SIGNUP_COHORT}
SELECT {_FIRST_KEYS},
  'week' || CAST(CAST(floor((p.dt - c.signup_date) / 7.0) AS BIGINT) + 1 AS VARCHAR) AS weeks_from_signup,
  {distinct_sql('', 'weekly_')}
FROM plays p JOIN cohort c ON p.user_id = c.user_id
WHERE p.dt BETWEEN c.signup_date AND least(c.signup_date + 27, c.window_end)
GROUP BY ALL
"""

FIRST_N_DAILY_EVENTS_SQL = f"""
WITH {_SIGNUP_COHORT}
SELECT {_FIRST_KEYS}, 'day' || CAST(a.dt - c.signup_date AS VARCHAR) AS days_from_signup,
  {app_sql('')}
FROM app_events a JOIN cohort c ON a.user_id = c.user_id
WHERE a.client_dt BETWEEN c.signup_date AND least(c.signup_date + 28, c.window_end)
  AND a.dt - c.signup_date <= 28
GROUP BY ALL
"""

FIRST_N_WEEKLY_EVENTS_SQL = f"""
WITH {_SIGNUP_COHORT}
SELECT {_FIRST_KEYS},
  'week' || CAST(CAST(floor((a.dt - c.signup_date) / 7.0) AS BIGINT) + 1 AS VARCHAR) AS weeks_from_signup,
  {screens_sql('')}
FROM app_events a JOIN cohort c ON a.user_id = c.user_id
WHERE a.client_dt BETWEEN c.signup_date AND least(c.signup_date + 27, c.window_end)
  AND a.dt - c.signup_date <= 27
GROUP BY ALL
"""

# Users whose paid period ends 2024-11-23: latest signup first.
_END_COHORT = """
ranked AS (
  SELECT user_id, free_trial_start_date, free_trial_end_date, paid_subscription_start_date,
    paid_subscription_end_date,
    row_number() OVER (PARTITION BY user_id ORDER BY dt DESC NULLS LAST,
      free_trial_start_date DESC NULLS LAST, free_trial_end_date DESC NULLS LAST,
      paid_subscription_start_date DESC NULLS LAST) AS rn
  FROM subscriptions WHERE paid_subscription_end_date = DATE '2024-11-23' AND user_id IS NOT NULL
),
cohort AS (SELECT * FROM ranked WHERE rn = 1)
"""

_LAST_KEYS = """c.user_id, c.free_trial_start_date, c.free_trial_end_date,
  c.paid_subscription_start_date, c.paid_subscription_end_date"""

LAST_N_DAILY_ENGAGEMENT_SQL = f"""
WITH {_END_COHORT}
SELECT {_LAST_KEYS}, 'day' || CAST(c.paid_subscription_end_date - p.dt AS VARCHAR) AS days_until_cancel,
  {engagement_sql('', 'daily_')}
FROM plays p JOIN cohort c ON p.user_id = c.user_id
WHERE p.dt BETWEEN c.paid_subscription_end_date - 56 AND c.paid_subscription_end_date
GROUP BY ALL
"""

LAST_N_WEEKLY_ENGAGEMENT_SQL = f"""
WITH {_END_COHORT}
SELECT {_LAST_KEYS},
  'week' || CAST(CAST(floor((c.paid_subscription_end_date - p.dt) / 7.0) AS BIGINT) + 1 AS VARCHAR) AS weeks_until_cancel,
  {distinct_sql('', 'weekly_')}
FROM plays p JOIN cohort c ON p.user_id = c.user_id
WHERE p.dt BETWEEN c.paid_subscription_end_date - 55 AND c.paid_subscription_end_date
GROUP BY ALL
"""

LAST_N_DAILY_EVENTS_SQL = f"""
WITH {_END_COHORT}
SELECT {_LAST_KEYS}, 'day' || CAST(c.paid_subscription_end_date - a.client_dt AS VARCHAR) AS days_until_cancel,
  {app_sql('')}
FROM app_events a JOIN cohort c ON a.user_id = c.user_id
WHERE a.client_dt BETWEEN c.paid_subscription_end_date - 56 AND c.paid_subscription_end_date
GROUP BY ALL
"""

LAST_N_WEEKLY_EVENTS_SQL = f"""
WITH {_END_COHORT}
SELECT {_LAST_KEYS},
  'week' || CAST(CAST(floor((c.paid_subscription_end_date - a.client_dt) / 7.0) AS BIGINT) + 1 AS VARCHAR)
    AS weeks_until_cancel,
  {screens_sql('')}
FROM app_events a JOIN cohort c ON a.user_id = c.user_id
WHERE a.client_dt BETWEEN c.paid_subscription_end_date - 55 AND c.paid_subscription_end_date
GROUP BY ALL
"""


def _snapshot(source: str, day: str, measures: str, windows: str) -> str:
    return f"""
SELECT s.user_id, DATE '2024-12-01' AS snapshot_date, 'last_' || CAST(w.w AS VARCHAR) || 'w' AS weeks_before_snapshot,
  {measures}
FROM {source} s JOIN (VALUES {windows}) AS w(w) ON (DATE '2024-12-01' - s.{day}) <= 7 * w.w
WHERE s.{day} BETWEEN DATE '2024-12-01' - 364 AND DATE '2024-12-01' - 1
  AND s.user_id IS NOT NULL AND starts_with(upper(s.user_id), 'USER')
GROUP BY ALL
"""


_FIVE = "(1), (4), (8), (26), (52)"

SNAPSHOT_ENGAGEMENT_SQL = _snapshot("plays", "dt", engagement_sql("", "daily_", ratio=False), _FIVE)
SNAPSHOT_DISTINCT_ENGAGEMENT_SQL = _snapshot("plays", "dt", distinct_sql("", "weekly_"), "(52)")
SNAPSHOT_APP_EVENTS_SQL = _snapshot("app_events", "client_dt", app_sql("", email=False), _FIVE)
SNAPSHOT_DISTINCT_APP_EVENTS_SQL = _snapshot("app_events", "client_dt", screens_sql(""), "(52)")
SNAPSHOT_MESSAGE_EVENTS_SQL = _snapshot("messages", "dt", messages_sql(), _FIVE)
