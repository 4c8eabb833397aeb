"""The same results in DuckDB SQL: the trailing user profile."""

from __future__ import annotations

from nightjar.operators.features_sql import TRAILING_ENGAGEMENT_SQL, TRAILING_EVENTS_SQL
from nightjar.operators.habits_sql import frequent_sql, played_sql, recent_sql

TRAILING_USER_PROFILE_SQL = f"""
WITH e AS ({TRAILING_ENGAGEMENT_SQL}),
a AS ({TRAILING_EVENTS_SQL}),
{recent_sql('content_type')},
{played_sql('content_type')},
{frequent_sql('content_type')},
picks AS (
  SELECT user_id, DATE '2024-10-01' AS snapshot_date, most_recent_content_type, most_playback_content_type,
    most_freq_content_type
  FROM recent_content_type FULL OUTER JOIN played_content_type USING (user_id)
    FULL OUTER JOIN frequent_content_type USING (user_id))
SELECT * FROM e FULL OUTER JOIN a USING (user_id, snapshot_date) FULL OUTER JOIN picks USING (user_id, snapshot_date)
"""
