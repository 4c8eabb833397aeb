"""The same results in DuckDB SQL: category picks, streaks and recency.

Written from the definitions, for the standard example parameters, so tests
can compare the DataFrame code against an independent formulation.
"""

from __future__ import annotations

_WINDOW = "dt BETWEEN DATE '2024-09-03' AND DATE '2024-09-30' AND user_id IS NOT NULL"


def recent_sql(col: str) -> str:
    return f"""
q AS (SELECT user_id, dt, {col} AS v FROM plays WHERE {_WINDOW} AND playback_ms > 10000),
last_day AS (SELECT user_id, max(dt) AS d FROM q GROUP BY user_id),
recent_{col} AS (
  SELECT q.user_id, min(q.v) AS most_recent_{col}
  FROM q JOIN last_day l ON q.user_id = l.user_id AND q.dt = l.d GROUP BY q.user_id)"""


def played_sql(col: str) -> str:
    return f"""
pg_{col} AS (SELECT user_id, {col} AS v, sum(playback_ms) AS s FROM plays WHERE {_WINDOW} GROUP BY ALL),
played_{col} AS (
  SELECT user_id, v AS most_playback_{col} FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY s DESC NULLS LAST, v ASC NULLS LAST) AS rn
    FROM pg_{col}) WHERE rn = 1)"""


def frequent_sql(col: str) -> str:
    return f"""
fg_{col} AS (SELECT user_id, {col} AS v, count(*) AS n FROM plays WHERE {_WINDOW} AND playback_ms > 10000 GROUP BY ALL),
frequent_{col} AS (
  SELECT user_id, v AS most_freq_{col} FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY n DESC, v ASC NULLS LAST) AS rn
    FROM fg_{col}) WHERE rn = 1)"""


MOST_RECENT_CATEGORY_SQL = f"""
WITH {recent_sql('content_type')}
SELECT user_id, DATE '2024-10-01' AS snapshot_date, most_recent_content_type FROM recent_content_type
"""

MOST_PLAYED_CATEGORY_SQL = f"""
WITH {played_sql('content_type')}
SELECT user_id, DATE '2024-10-01' AS snapshot_date, most_playback_content_type FROM played_content_type
"""

MOST_FREQUENT_CATEGORY_SQL = f"""
WITH {frequent_sql('content_type')}
SELECT user_id, DATE '2024-10-01' AS snapshot_date, most_freq_content_type FROM frequent_content_type
"""


def _preferences() -> str:
    ctes = []
    for c in ("content_type", "content_id", "playlist_id"):
        ctes.append(recent_sql(c).replace("q AS", f"q_{c} AS").replace("FROM q ", f"FROM q_{c} ")
                    .replace("JOIN last_day", f"JOIN last_day_{c}").replace("last_day AS", f"last_day_{c} AS")
                    .replace("q.", f"q_{c}."))
        ctes.append(played_sql(c))
        ctes.append(frequent_sql(c))
    users = f"base AS (SELECT DISTINCT user_id FROM plays WHERE {_WINDOW})"
    cols = []
    joins = []
    for c in ("content_type", "content_id", "playlist_id"):
        cols += [f"most_recent_{c}", f"most_playback_{c}", f"most_freq_{c}"]
        joins += [f"LEFT JOIN recent_{c} USING (user_id)", f"LEFT JOIN played_{c} USING (user_id)",
                  f"LEFT JOIN frequent_{c} USING (user_id)"]
    return (
        "WITH " + ",".join(ctes) + ",\n" + users + "\nSELECT user_id, DATE '2024-10-01' AS snapshot_date, "
        + ", ".join(cols) + "\nFROM base " + " ".join(joins)
    )


CATEGORY_PREFERENCES_SQL = _preferences()

_SNAPSHOT_DAYS = """
days AS (
  SELECT DISTINCT user_id, dt FROM plays
  WHERE dt BETWEEN DATE '2024-12-01' - 365 AND DATE '2024-12-01' - 1
    AND user_id IS NOT NULL AND starts_with(upper(user_id), 'USER'))"""

LONGEST_STREAK_SQL = f"""
WITH {_SNAPSHOT_DAYS},
islands AS (
  SELECT user_id, dt - CAST(row_number() OVER (PARTITION BY user_id ORDER BY dt) AS INTEGER) AS grp FROM days),
runs AS (SELECT user_id, grp, count(*) AS n FROM islands GROUP BY ALL)
SELECT user_id, DATE '2024-12-01' AS snapshot_date, max(n) AS longest_streak_last52weeks FROM runs GROUP BY user_id
"""

DAYS_SINCE_LAST_PLAYBACK_SQL = f"""
WITH {_SNAPSHOT_DAYS}
SELECT user_id, DATE '2024-12-01' AS snapshot_date,
  CAST(DATE '2024-12-01' - max(dt) AS INTEGER) AS days_since_last_playback
FROM days GROUP BY user_id
"""

ACTIVITY_STREAKS_SQL = """
WITH days AS (SELECT user_id, dt, count(*) AS n FROM plays WHERE user_id IS NOT NULL GROUP BY ALL),
islands AS (
  SELECT *, dt - CAST(row_number() OVER (PARTITION BY user_id ORDER BY dt) AS INTEGER) AS grp FROM days)
SELECT user_id, min(dt) AS streak_start, max(dt) AS streak_end,
  CAST(max(dt) - min(dt) + 1 AS INTEGER) AS streak_days, sum(n) AS play_rows
FROM islands GROUP BY user_id, grp
"""
