-- Each store's menu items by the state of their link.
WITH items AS (
    SELECT *, coalesce(product_id IN (SELECT product_id FROM products), false) AS linked FROM imported_products
)
SELECT store_id, count(*) AS item_count, count(*) FILTER (linked) AS linked_items,
       count(product_id) - linked_items AS dangling_items, count(*) - count(product_id) AS unlinked_items,
       count(*) FILTER (linked AND contains(lower(linked_by), 'autolinker')) AS auto_linked_items,
       count(*) FILTER (linked AND link_date_filled >= TIMESTAMP '2024-06-24') AS recently_linked_items,
       count(*) FILTER (flagged) AS flagged_items, linked_items / item_count AS linked_share
FROM items
GROUP BY store_id
