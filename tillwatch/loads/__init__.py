"""Jobs that write tables for downstream consumers: full loads, weekly upserts and CSV exports."""
