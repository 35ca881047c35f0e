-- When each brand was first linked in each state and each category.
WITH placed AS (
    ${placed_menu_items}
), members (pair_type, pair_value, brand, imported_product_id, link_date) AS (
    SELECT 'state', state, brand, imported_product_id, link_date FROM placed
    UNION
    SELECT 'category', category, brand, imported_product_id, link_date FROM placed
), dated AS (
    SELECT *, min(link_date) OVER (PARTITION BY pair_type, pair_value, brand) AS link_dt,
           date_trunc('week', link_dt)::DATE + 7 AS week
    FROM members
)
SELECT pair_type, pair_value, brand, link_dt, week, count(*) AS item_count,
       count(*) FILTER (link_date < week) AS first_week_items,
       rank() OVER (PARTITION BY pair_type, brand ORDER BY link_dt)::INT AS entry_rank
FROM dated
WHERE pair_value IS NOT NULL AND link_dt IS NOT NULL
GROUP BY pair_type, pair_value, brand, link_dt, week
