-- Each catalogue product's items, in pages of 65,536 id values.
SELECT product_id, imported_product_id >> 16 AS page,
       list(imported_product_id ORDER BY imported_product_id) AS item_ids
FROM imported_products SEMI JOIN products USING (product_id)
GROUP BY ALL
