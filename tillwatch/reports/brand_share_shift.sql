-- The brands on which any alert rule fires, with their current figures and sale dates.
WITH history AS (
    SELECT state, category, brand, min(sold_on) AS first_sale, max(sold_on) AS last_sale,
           (sum(quantity) FILTER (sold_on >= DATE '2024-06-24'))::BIGINT AS current_quantity
    FROM fact_daily_product_sales JOIN dim_product USING (insights_product_key)
    GROUP BY ALL
)
SELECT DATE '2024-07-01' AS week, state, category, brand, current_sales, current_quantity,
       current_share AS current_brand_category_share, share_change AS brand_category_share_change,
       current_sales::DOUBLE / nullif(current_quantity, 0) AS current_aip, first_sale, last_sale
FROM (${brand_period_compare})
JOIN history USING (state, category, brand)
SEMI JOIN (${fired_alert_rules}) USING (state, category, brand)
