-- Sales, units and their quotient per market and brand over all history.
SELECT state, category, brand, sum(sales) AS total_sales, sum(quantity)::BIGINT AS total_quantity,
       total_sales::DOUBLE / nullif(total_quantity, 0) AS aip
FROM (${branded_sales})
GROUP BY state, category, brand
