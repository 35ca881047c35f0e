-- Products whose first figure of the two weeks in a state falls in the current one.
SELECT state, insights_product_key
FROM fact_daily_product_sales
WHERE state IS NOT NULL AND sold_on >= DATE '2024-06-17'
GROUP BY ALL
HAVING min(sold_on) >= DATE '2024-06-24'
