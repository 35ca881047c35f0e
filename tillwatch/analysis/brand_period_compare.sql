-- Sales, share and rank of every brand in the prior and the current week.
WITH totals AS (
    SELECT state, category, brand, sold_on >= DATE '2024-06-24' AS is_current,
           sum(sales) AS sales, sum(quantity) AS quantity
    FROM fact_daily_product_sales JOIN dim_product USING (insights_product_key)
    WHERE sold_on >= DATE '2024-06-17' AND state IS NOT NULL AND category IS NOT NULL AND brand <> 'House Brand'
    GROUP BY ALL
), standings AS (
    SELECT *, sales::DOUBLE / nullif(sum(sales) OVER market, 0)::DOUBLE AS share,
           rank() OVER (market ORDER BY sales DESC NULLS FIRST, quantity DESC NULLS FIRST)::INT AS place
    FROM totals
    WINDOW market AS (PARTITION BY state, category, is_current)
)
SELECT state, category, brand,
       CASE WHEN earlier.place IS NULL THEN 'entered' WHEN later.place IS NULL THEN 'exited' ELSE 'both' END AS status,
       earlier.sales AS prior_sales, later.sales AS current_sales,
       earlier.share AS prior_share, later.share AS current_share,
       earlier.place AS prior_rank, later.place AS current_rank,
       later.share - earlier.share AS share_change
FROM (SELECT * FROM standings WHERE NOT is_current) AS earlier
FULL JOIN (SELECT * FROM standings WHERE is_current) AS later USING (state, category, brand)
