-- People's events, cut wherever more than 30 minutes pass.
WITH events AS (
    SELECT userid, action, eventdatepst,
           eventdatepst > lag(eventdatepst) OVER person + INTERVAL 30 MINUTE AS after_pause
    FROM link_events JOIN app_users ON id = userid
    WHERE eventdatepst IS NOT NULL AND contains(lower(name), 'autolinker') IS NOT TRUE
    WINDOW person AS (PARTITION BY userid ORDER BY eventdatepst)
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY userid ORDER BY eventdatepst) AS pauses FROM events
)
SELECT userid, min(eventdatepst) AS session_start, max(eventdatepst) AS session_end, count(*) AS event_count,
       count(*) FILTER (action = 'Link') AS link_count, count(*) FILTER (action = 'Unlink') AS unlink_count
FROM numbered
GROUP BY userid, pauses
