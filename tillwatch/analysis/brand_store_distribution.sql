-- The share of a market's stores, and of their sales, that each brand reaches per week.
WITH lines AS (
    ${branded_lines}
), shelves AS (
    SELECT week_start, state, category, store_id, coalesce(sum(net), 0) AS store_sales FROM lines GROUP BY ALL
), markets AS (
    SELECT week_start, state, category, count(*) AS category_stores, sum(store_sales) AS market_sales
    FROM shelves
    GROUP BY ALL
)
SELECT week_start, state, category, brand, count(*) AS selling_stores, category_stores,
       count(*) / category_stores AS store_share,
       sum(store_sales)::DOUBLE / nullif(market_sales, 0) AS weighted_share
FROM (SELECT DISTINCT week_start, state, category, brand, store_id FROM lines)
JOIN shelves USING (week_start, state, category, store_id)
JOIN markets USING (week_start, state, category)
GROUP BY week_start, state, category, brand, category_stores, market_sales
