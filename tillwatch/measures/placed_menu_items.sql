-- Linked items of named brands, once under each state that their store is listed in.
SELECT DISTINCT item.imported_product_id, store_id, store.state, product_id, products.category,
       maker.name AS brand, item.link_date
FROM imported_products AS item
JOIN stores AS store USING (store_id)
JOIN products USING (product_id)
JOIN dim_brand AS maker USING (brand_id)
WHERE maker.name IS NOT NULL
