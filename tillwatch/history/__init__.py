"""Jobs that backfill weekly alerts and rebuild link history."""
