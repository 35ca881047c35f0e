-- Every brand's first link and first sale per state, and its sales in the 30 days from that link.
WITH menu AS (
    SELECT pair_value AS state, brand, link_dt, link_dt::DATE AS first_day
    FROM (${new_brand_pairs_backfill})
    WHERE pair_type = 'state' AND brand <> 'House Brand'
), sold AS (
    SELECT state, brand, sold_on, sum(sales) AS sales
    FROM fact_daily_product_sales JOIN dim_product USING (insights_product_key)
    WHERE state IS NOT NULL AND sold_on IS NOT NULL AND brand <> 'House Brand'
    GROUP BY ALL
), launches AS (
    SELECT menu.*, coalesce(sum(sales) FILTER (sold.brand = menu.brand), 0) AS launch_sales, sum(sales) AS state_sales
    FROM menu LEFT JOIN sold ON sold.state = menu.state AND sold_on BETWEEN first_day AND first_day + 29
    GROUP BY ALL
)
SELECT state, brand,
       CASE WHEN link_dt IS NULL THEN 'market_only' WHEN first_sale IS NULL THEN 'menu_only' ELSE 'both' END AS status,
       link_dt, first_sale, (first_sale - first_day)::INT AS days_to_sale,
       launch_sales, launch_sales::DOUBLE / nullif(state_sales, 0)::DOUBLE AS launch_share
FROM launches FULL JOIN (SELECT state, brand, min(sold_on) AS first_sale FROM sold GROUP BY ALL) USING (state, brand)
