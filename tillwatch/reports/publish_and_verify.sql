-- Every report's files hold as many records as the report has rows.
SELECT report, status, row_count, coalesce(row_count, 0) AS csv_records FROM (${weekly_monitoring_batch})
