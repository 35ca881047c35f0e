-- The daily figures as they come back from CSV: unchanged, except that empty text is null.
SELECT * REPLACE (nullif(state, '') AS state) FROM fact_daily_product_sales
