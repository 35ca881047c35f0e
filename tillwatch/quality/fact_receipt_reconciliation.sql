-- Market figures beside receipt lines per state, category and day.
WITH sides (side, state, category, sale_date, amount) AS (
    SELECT 'market', state, category, sold_on, sales
    FROM fact_daily_product_sales LEFT JOIN dim_product USING (insights_product_key)
    UNION ALL
    SELECT 'receipts', state, category, sale_date, net FROM (${described_lines}) WHERE exclude_from_insights <> 1
)
SELECT state, category, sale_date, if(min(side) = max(side), min(side) || '_only', 'both') AS status,
       sum(amount) FILTER (side = 'market') AS market_sales, sum(amount) FILTER (side = 'receipts') AS receipt_sales,
       receipt_sales::DOUBLE / nullif(market_sales, 0) AS coverage
FROM sides
WHERE state IS NOT NULL AND sale_date IS NOT NULL
GROUP BY state, category, sale_date
