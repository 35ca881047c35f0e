-- How the brand shares of a market change when one new store is pooled with all stores that are not new.
WITH lines AS (
    SELECT *, store_id IN (
        SELECT store_id FROM stores WHERE active = 1 AND date_created BETWEEN DATE '2024-06-24' AND DATE '2024-06-30'
    ) AS is_new
    FROM (${branded_lines})
    WHERE transaction_date_local BETWEEN TIMESTAMP '2024-06-01' AND TIMESTAMP '2024-06-30'
), brands AS (
    SELECT added.store_id, state, category, brand,
           coalesce(sum(net) FILTER (is_new), 0) AS own, coalesce(sum(net) FILTER (NOT is_new), 0) AS base
    FROM (SELECT DISTINCT store_id, state, category FROM lines WHERE is_new) AS added
    JOIN lines USING (state, category)
    WHERE NOT is_new OR lines.store_id = added.store_id
    GROUP BY ALL
), changes AS (
    SELECT *, sum(own) OVER market AS store_sales, sum(base) OVER market AS base_sales,
           (own * base_sales - base * store_sales)::DOUBLE
               / nullif(base_sales * (base_sales + store_sales), 0)::DOUBLE AS change
    FROM brands
    WINDOW market AS (PARTITION BY store_id, state, category)
)
SELECT store_id, state, category, store_sales, base_sales, sum(abs(change)) / 2 AS share_moved,
       first(brand ORDER BY change DESC, brand) FILTER (change IS NOT NULL) AS top_brand, max(change) AS top_change
FROM changes
GROUP BY ALL
