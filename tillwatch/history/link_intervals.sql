-- Each link, numbered within its item and ended by the item's next event.
WITH events AS (
    SELECT DISTINCT importedproductid, eventdatepst, action, productid
    FROM link_events
    WHERE action IN ('Link', 'Unlink') AND importedproductid IS NOT NULL AND eventdatepst IS NOT NULL
)
SELECT importedproductid, (count(*) FILTER (action = 'Link') OVER item)::INT AS link_number, productid,
       eventdatepst AS valid_from, lead(eventdatepst) OVER item AS valid_to, lead(action) OVER item AS ended_by
FROM events
WINDOW item AS (PARTITION BY importedproductid ORDER BY eventdatepst, action DESC, productid NULLS FIRST)
QUALIFY action = 'Link'
