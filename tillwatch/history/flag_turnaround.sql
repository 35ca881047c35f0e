-- Every flag with the first later link, unlink or approval of its item.
WITH flags AS (
    SELECT DISTINCT importedproductid, eventdatepst AS flagged_at
    FROM link_events
    WHERE action = 'Flag' AND importedproductid IS NOT NULL AND eventdatepst IS NOT NULL
)
SELECT flags.*, action AS answer, eventdatepst AS answered_at,
       (epoch_us(eventdatepst) - epoch_us(flagged_at)) // 1000000 AS seconds_to_answer, flagged AS still_flagged
FROM flags
LEFT JOIN link_events AS later
  ON later.importedproductid = flags.importedproductid AND eventdatepst > flagged_at
 AND action IN ('Link', 'Unlink', 'Approve')
LEFT JOIN imported_products ON imported_product_id = flags.importedproductid
QUALIFY row_number() OVER (
    PARTITION BY flags.importedproductid, flagged_at
    ORDER BY eventdatepst, list_position(['Link', 'Unlink', 'Approve'], action)
) = 1
