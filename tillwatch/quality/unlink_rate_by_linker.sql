-- Each user's links per week, and those undone within seven days.
WITH links AS (
    SELECT DISTINCT userid, importedproductid, productid, eventdatepst, EXISTS (
        FROM link_events AS later
        WHERE later.action = 'Unlink' AND later.importedproductid = link.importedproductid
          AND coalesce(later.productid, link.productid) = link.productid
          AND later.eventdatepst > link.eventdatepst AND later.eventdatepst <= link.eventdatepst + INTERVAL 168 HOUR
    ) AS undone
    FROM link_events AS link
    WHERE action = 'Link' AND userid IS NOT NULL AND importedproductid IS NOT NULL AND productid IS NOT NULL
      AND eventdatepst IS NOT NULL
)
SELECT userid, date_trunc('week', eventdatepst)::DATE AS week_start, name AS user_name, count(*) AS link_count,
       count(*) FILTER (undone) AS undone_count, undone_count / link_count AS undone_share
FROM links LEFT JOIN app_users ON id = userid
GROUP BY userid, week_start, name
