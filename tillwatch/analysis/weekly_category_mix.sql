-- Each category's weekly sales and share of its state, this week and the week before.
WITH totals AS (
    SELECT date_trunc('week', sold_on)::DATE AS week_start, state, category,
           coalesce(sum(sales), 0) AS total_sales,
           coalesce(sum(sales) FILTER (brand = 'House Brand'), 0) AS house_brand_sales,
           coalesce(sum(sales) FILTER (brand IS NULL), 0) AS unbranded_sales
    FROM fact_daily_product_sales LEFT JOIN dim_product USING (insights_product_key)
    WHERE state IS NOT NULL AND sold_on IS NOT NULL
    GROUP BY ALL
), shares AS (
    SELECT *, total_sales::DOUBLE / nullif(sum(total_sales) OVER (PARTITION BY week_start, state), 0) AS state_share
    FROM totals
)
SELECT later.*, earlier.state_share AS prior_state_share
FROM shares AS later
LEFT JOIN shares AS earlier
  ON earlier.state = later.state AND earlier.category IS NOT DISTINCT FROM later.category
 AND earlier.week_start = later.week_start - 7
