"""Streaming jobs that incrementally update an output table as rows are appended to a source table.

Rows can arrive months late and must not be dropped, so no watermarks are used. Restarting a job with
the same output folder resumes it with exactly-once semantics, regardless of where it stopped.
Each micro-batch is joined to the current snapshot of the other tables.
"""
