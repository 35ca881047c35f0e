-- Each item's last link or unlink.
SELECT importedproductid, if(action = 'Link', event.productid, NULL) AS productid, action AS last_action,
       eventdatepst AS last_event_at
FROM link_events AS event
WHERE action IN ('Link', 'Unlink') AND importedproductid IS NOT NULL AND eventdatepst IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY importedproductid ORDER BY eventdatepst DESC, action, event.productid DESC NULLS LAST
) = 1
