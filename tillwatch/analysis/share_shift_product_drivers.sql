-- The five products of each alerted brand whose sales moved most.
WITH changes AS (
    SELECT state, category, brand, insights_product_key,
           coalesce(sum(sales) FILTER (is_prior), 0) AS prior_sales,
           coalesce(sum(sales) FILTER (is_current), 0) AS current_sales
    FROM (${branded_sales}) SEMI JOIN (${fired_alert_rules}) USING (state, category, brand)
    WHERE is_prior OR is_current
    GROUP BY ALL
)
SELECT state, category, brand, row_number() OVER alert::INT AS driver_rank, insights_product_key,
       prior_sales, current_sales, current_sales - prior_sales AS sales_change
FROM changes
WINDOW alert AS (
    PARTITION BY state, category, brand ORDER BY abs(current_sales - prior_sales) DESC, insights_product_key
)
QUALIFY driver_rank <= 5
