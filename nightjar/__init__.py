"""Per-user behavioural feature tables from playback, app-event, messaging and subscription logs, on Spark."""
