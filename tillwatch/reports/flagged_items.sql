-- Menu items flagged from outside the company in the last week.
SELECT store.state, item.name AS product_name, item.brand, item.vendor, item.category, item.product_type,
       item.unit, item.flagged_date, item.flag_comments, item.flagged_by,
       'https://catalog.example/importedproducts/' || item.imported_product_id AS link_to_imported_product,
       item.imported_product_id, store_id, item.flagged
FROM imported_products AS item
JOIN stores AS store USING (store_id)
WHERE item.flagged
  AND item.flagged_date >= TIMESTAMP '2024-06-24'
  AND NOT contains(lower(item.flagged_by), 'internal.example')
