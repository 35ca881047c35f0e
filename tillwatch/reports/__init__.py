"""The eight weekly reports and the batch job that publishes them.

Each report has a function that only builds its DataFrame and a job that also publishes it as CSV.
"""
