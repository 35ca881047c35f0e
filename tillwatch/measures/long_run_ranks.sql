-- Each market's brands ranked over all history.
SELECT * EXCLUDE (aip), rank() OVER (
    PARTITION BY state, category ORDER BY total_sales DESC NULLS FIRST, total_quantity DESC NULLS FIRST
)::INT AS brand_rank
FROM (${average_item_prices})
