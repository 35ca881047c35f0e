-- Links with the earliest unlink of the same item and product in the next 24 hours.
SELECT importedproductid, productid, link.eventdatepst AS linked_at, min(later.eventdatepst) AS unlinked_at,
       date_sub('second', linked_at, unlinked_at) AS seconds_linked
FROM link_events AS link JOIN link_events AS later USING (importedproductid, productid)
WHERE link.action = 'Link' AND later.action = 'Unlink'
  AND later.eventdatepst > link.eventdatepst AND later.eventdatepst <= link.eventdatepst + INTERVAL 24 HOUR
GROUP BY importedproductid, productid, linked_at
