-- Each brand's items per state, in pages of 65,536 id values.
SELECT state, brand, imported_product_id >> 16 AS page,
       string_agg(imported_product_id::VARCHAR, ', ' ORDER BY imported_product_id) AS variations
FROM (${placed_menu_items})
WHERE state IS NOT NULL
GROUP BY ALL
