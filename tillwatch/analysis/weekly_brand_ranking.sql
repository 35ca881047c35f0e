-- Sales, item price, rank and share of every brand per week and market.
SELECT week_start, state, category, brand, sum(sales) AS total_sales, sum(quantity)::BIGINT AS total_quantity,
       sum(sales)::DOUBLE / nullif(sum(quantity), 0) AS aip,
       rank() OVER (market ORDER BY sum(sales) DESC NULLS FIRST, sum(quantity) DESC NULLS FIRST)::INT AS brand_rank,
       sum(sales)::DOUBLE / nullif(sum(sum(sales)) OVER market, 0)::DOUBLE AS market_share
FROM (${branded_sales})
GROUP BY week_start, state, category, brand
WINDOW market AS (PARTITION BY week_start, state, category)
