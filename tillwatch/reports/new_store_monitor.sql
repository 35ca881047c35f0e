-- The new-store alerts of the run date.
SELECT * EXCLUDE (week) FROM (${new_store_monitor_backfill}) WHERE week = DATE '2024-07-01'
