"""Business logic as DataFrame transformations shared by reports, backfills, analyses and streaming jobs."""
