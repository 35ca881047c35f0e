-- Brand ids with everything that can be reached through shared names and moved products.
WITH RECURSIVE listed AS (
    SELECT DISTINCT brand_id, trim(lower(name), ' ') AS name FROM (FROM brands UNION FROM dim_brand)
), moves AS (
    SELECT brand_id, original_brand_id
    FROM products
    WHERE brand_id IN (SELECT brand_id FROM listed) AND original_brand_id IN (SELECT brand_id FROM listed)
), aliases (brand_id, other_id) AS (
    SELECT one.brand_id, other.brand_id
    FROM listed AS one JOIN listed AS other USING (name)
    WHERE name NOT IN ('', 'house brand')
    UNION ALL
    SELECT unnest([brand_id, original_brand_id]), unnest([original_brand_id, brand_id]) FROM moves
), reach (brand_id, reached) AS (
    SELECT brand_id, brand_id FROM listed
    UNION
    SELECT reach.brand_id, other_id FROM reach JOIN aliases ON aliases.brand_id = reach.reached
)
SELECT reach.brand_id, min(reached) AS group_id, count(DISTINCT reached) AS group_size,
       count(product_id) AS group_products
FROM reach LEFT JOIN products ON products.brand_id = reached
GROUP BY reach.brand_id
