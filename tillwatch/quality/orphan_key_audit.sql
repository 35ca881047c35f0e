-- Per foreign key: all rows, those with a null key, and those whose key has no parent.
WITH uses (child_table, child_column, parent_table, key, has_parent) AS (
    SELECT 'product_sales', 'store_id', 'stores', store_id, store_id IN (SELECT store_id FROM stores)
    FROM product_sales
    UNION ALL
    SELECT 'product_sales', 'customer_key', 'customers', customer_key,
           customer_key IN (SELECT customer_key FROM customers)
    FROM product_sales
    UNION ALL
    SELECT 'product_sales', 'insights_product_key', 'dim_product', insights_product_key,
           insights_product_key IN (SELECT insights_product_key FROM dim_product)
    FROM product_sales
    UNION ALL
    SELECT 'fact_daily_product_sales', 'insights_product_key', 'dim_product', insights_product_key,
           insights_product_key IN (SELECT insights_product_key FROM dim_product)
    FROM fact_daily_product_sales
    UNION ALL
    SELECT 'imported_products', 'store_id', 'stores', store_id, store_id IN (SELECT store_id FROM stores)
    FROM imported_products
    UNION ALL
    SELECT 'imported_products', 'product_id', 'products', product_id, product_id IN (SELECT product_id FROM products)
    FROM imported_products
    UNION ALL
    SELECT 'imported_products', 'predicted_category_id', 'categories', predicted_category_id,
           predicted_category_id IN (SELECT category_id FROM categories)
    FROM imported_products
    UNION ALL
    SELECT 'link_events', 'userid', 'app_users', userid, userid IN (SELECT id FROM app_users)
    FROM link_events
    UNION ALL
    SELECT 'link_events', 'importedproductid', 'imported_products', importedproductid,
           importedproductid IN (SELECT imported_product_id FROM imported_products)
    FROM link_events
    UNION ALL
    SELECT 'link_events', 'productid', 'products', productid, productid IN (SELECT product_id FROM products)
    FROM link_events
    UNION ALL
    SELECT 'products', 'brand_id', 'brands', brand_id, brand_id IN (SELECT brand_id FROM brands)
    FROM products
    UNION ALL
    SELECT 'products', 'brand_id', 'dim_brand', brand_id, brand_id IN (SELECT brand_id FROM dim_brand)
    FROM products
), foreign_keys (child_table, child_column, parent_table) AS (
    VALUES ('product_sales', 'store_id', 'stores'),
           ('product_sales', 'customer_key', 'customers'),
           ('product_sales', 'insights_product_key', 'dim_product'),
           ('fact_daily_product_sales', 'insights_product_key', 'dim_product'),
           ('imported_products', 'store_id', 'stores'),
           ('imported_products', 'product_id', 'products'),
           ('imported_products', 'predicted_category_id', 'categories'),
           ('link_events', 'userid', 'app_users'),
           ('link_events', 'importedproductid', 'imported_products'),
           ('link_events', 'productid', 'products'),
           ('products', 'brand_id', 'brands'),
           ('products', 'brand_id', 'dim_brand')
)
SELECT child_table, child_column, parent_table, count(uses.child_table) AS row_count,
       row_count - count(key) AS null_rows,
       count(key) FILTER (NOT has_parent) AS orphan_rows,
       count(DISTINCT key) FILTER (NOT has_parent) AS orphan_keys
FROM foreign_keys LEFT JOIN uses USING (child_table, child_column, parent_table)
GROUP BY child_table, child_column, parent_table
