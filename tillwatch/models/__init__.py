"""Models trained on the source tables. Each uses a time-based split to avoid leaking later rows into training."""
