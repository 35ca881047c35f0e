-- The daily figures that brand comparisons use, with their week and whether they lie in either period.
SELECT *, date_trunc('week', sold_on)::DATE AS week_start,
       sold_on BETWEEN DATE '2024-06-17' AND DATE '2024-06-23' AS is_prior,
       sold_on >= DATE '2024-06-24' AS is_current
FROM fact_daily_product_sales JOIN dim_product USING (insights_product_key)
WHERE state IS NOT NULL AND sold_on IS NOT NULL AND category IS NOT NULL AND brand <> 'House Brand'
