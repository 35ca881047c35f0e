-- Days at twice or half the median of the same weekday over the eight weeks before.
WITH daily AS (
    SELECT state, category, sold_on AS sale_date, sum(sales) AS sales
    FROM fact_daily_product_sales JOIN dim_product USING (insights_product_key)
    WHERE state IS NOT NULL AND category IS NOT NULL AND sold_on IS NOT NULL
    GROUP BY ALL
), judged AS (
    SELECT state, category,
           unnest(generate_series(min(sale_date) + 56, DATE '2024-06-30', INTERVAL 1 DAY))::DATE AS today
    FROM daily
    GROUP BY state, category
), baselines AS (
    SELECT state, category, today AS sale_date, list_sort(list(coalesce(sales, 0))) AS earlier
    FROM (SELECT *, today - unnest([7, 14, 21, 28, 35, 42, 49, 56]) AS sale_date FROM judged)
    LEFT JOIN daily USING (state, category, sale_date)
    GROUP BY state, category, today
)
SELECT state, category, sale_date, coalesce(sales, 0) AS day_sales, (earlier[4] + earlier[5])::DOUBLE / 2 AS baseline,
       day_sales::DOUBLE / baseline AS sales_ratio
FROM baselines LEFT JOIN daily USING (state, category, sale_date)
WHERE baseline > 0 AND (day_sales >= earlier[4] + earlier[5] OR 4 * day_sales <= earlier[4] + earlier[5])
