-- The week's new brands in a state, with the earliest older link of any of their aliases there.
WITH brand_groups AS (
    SELECT brand_id, name, group_id FROM dim_brand JOIN (${brand_alias_groups}) USING (brand_id) WHERE name IS NOT NULL
), older_links AS (
    SELECT stores.state, group_id, brand_groups.name AS known_as, link_date AS known_since
    FROM imported_products JOIN stores USING (store_id) JOIN products USING (product_id)
    JOIN brand_groups USING (brand_id)
    WHERE link_date < TIMESTAMP '2024-06-24'
)
SELECT state, brand, link_dt, known_as, known_since
FROM (${new_brand_in_state})
JOIN brand_groups ON name = brand
JOIN older_links USING (state, group_id)
QUALIFY row_number() OVER (PARTITION BY state, brand ORDER BY known_since, known_as) = 1
