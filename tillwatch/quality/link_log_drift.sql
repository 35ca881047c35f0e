-- Menu items whose stored link is not the one that the log ends with.
SELECT imported_product_id, product_id, productid AS logged_product_id,
       CASE WHEN productid IS NULL THEN 'not_in_log' WHEN product_id IS NULL THEN 'not_in_table'
            ELSE 'different_product' END AS drift,
       last_event_at
FROM imported_products LEFT JOIN (${stream_current_links}) ON importedproductid = imported_product_id
WHERE product_id IS DISTINCT FROM productid
