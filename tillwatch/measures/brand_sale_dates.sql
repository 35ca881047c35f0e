-- The first and last day of each brand in each market.
SELECT state, category, brand, min(sold_on) AS first_sale, max(sold_on) AS last_sale
FROM (${branded_sales})
GROUP BY ALL
