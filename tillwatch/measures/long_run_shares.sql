-- Each brand's share of its market over all history.
SELECT state, category, brand, total_sales,
       total_sales::DOUBLE / nullif(sum(total_sales) OVER (PARTITION BY state, category), 0) AS market_share
FROM (${average_item_prices})
