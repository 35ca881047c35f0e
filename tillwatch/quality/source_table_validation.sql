-- Rows, nulls, blank texts and repeated keys per column, counted over all cells turned into text.
WITH all_rows AS (
    SELECT 'product_sales' AS table_name, COLUMNS(*)::VARCHAR FROM product_sales
    UNION ALL BY NAME SELECT 'fact_daily_product_sales' AS table_name, COLUMNS(*)::VARCHAR FROM fact_daily_product_sales
    UNION ALL BY NAME SELECT 'dim_product' AS table_name, COLUMNS(*)::VARCHAR FROM dim_product
    UNION ALL BY NAME SELECT 'stores' AS table_name, COLUMNS(*)::VARCHAR FROM stores
    UNION ALL BY NAME SELECT 'customers' AS table_name, COLUMNS(*)::VARCHAR FROM customers
    UNION ALL BY NAME SELECT 'imported_products' AS table_name, COLUMNS(*)::VARCHAR FROM imported_products
    UNION ALL BY NAME SELECT 'products' AS table_name, COLUMNS(*)::VARCHAR FROM products
    UNION ALL BY NAME SELECT 'link_events' AS table_name, COLUMNS(*)::VARCHAR FROM link_events
    UNION ALL BY NAME SELECT 'categories' AS table_name, COLUMNS(*)::VARCHAR FROM categories
    UNION ALL BY NAME SELECT 'brands' AS table_name, COLUMNS(*)::VARCHAR FROM brands
    UNION ALL BY NAME SELECT 'dim_brand' AS table_name, COLUMNS(*)::VARCHAR FROM dim_brand
    UNION ALL BY NAME SELECT 'app_users' AS table_name, COLUMNS(*)::VARCHAR FROM app_users
), cells AS (
    FROM all_rows UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE table_name)))
), declared AS (
    SELECT table_name, column_name, data_type = 'VARCHAR' AS is_text,
           ordinal_position = 1
               AND table_name NOT IN ('product_sales', 'fact_daily_product_sales', 'link_events') AS is_key
    FROM information_schema.columns
    WHERE table_name IN ('product_sales', 'fact_daily_product_sales', 'dim_product', 'stores', 'customers',
                         'imported_products', 'products', 'link_events', 'categories', 'brands', 'dim_brand',
                         'app_users')
)
SELECT table_name, column_name, count(cells.table_name) AS row_count, row_count - count(cell) AS null_count,
       if(is_text, count(cell) FILTER (regexp_full_match(cell, ' *')), NULL) AS blank_count,
       if(is_key, count(cell) - count(DISTINCT cell), NULL) AS surplus_keys
FROM declared LEFT JOIN cells USING (table_name, column_name)
GROUP BY table_name, column_name, is_text, is_key
