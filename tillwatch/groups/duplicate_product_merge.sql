-- Products entered more than once, with the one that stays and their menu items before and after the merge.
WITH entries AS (
    SELECT *, (
        SELECT count(*) FROM imported_products AS item WHERE item.product_id = products.product_id
    ) AS items_before
    FROM products
    WHERE trim(product, ' ') <> '' AND brand_id IS NOT NULL
)
SELECT product_id, first(product_id) OVER (alike ORDER BY items_before DESC, product_id) AS survivor_id,
       count(*) OVER alike AS group_size, items_before,
       if(product_id = survivor_id, sum(items_before) OVER alike, 0)::BIGINT AS items_after
FROM entries
WINDOW alike AS (
    PARTITION BY trim(lower(product), ' '), brand_id, category, primary_trait_value_number, primary_trait_name
)
QUALIFY group_size > 1
