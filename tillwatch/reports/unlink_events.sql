-- The unlinks of the last eight days.
SELECT * FROM (${stream_unlink_events}) WHERE eventdatepst >= TIMESTAMP '2024-06-23'
