-- Pairs of state and brand whose earliest link dates from the last week.
SELECT state, brand, min(link_date) AS link_dt, count(DISTINCT imported_product_id) AS item_count
FROM (${placed_menu_items})
WHERE state IS NOT NULL
GROUP BY state, brand
HAVING link_dt >= TIMESTAMP '2024-06-24'
