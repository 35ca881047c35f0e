-- Every catalogue product with the menu items linked to it.
SELECT product_id, count(imported_product_id) AS item_count, count(DISTINCT store_id) AS store_count,
       count(DISTINCT name) AS name_count, min(link_date) AS first_link, max(link_date) AS last_link,
       coalesce(list_sort(list(imported_product_id) FILTER (imported_product_id IS NOT NULL)), []) AS item_ids
FROM products LEFT JOIN imported_products USING (product_id)
GROUP BY product_id
