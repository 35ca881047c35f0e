-- Lines and net sales per state and day of the prior period.
SELECT state, sale_date, count(*) AS line_count, sum(net) AS net_sales
FROM (${described_lines})
WHERE state IS NOT NULL AND sale_date BETWEEN DATE '2024-06-17' AND DATE '2024-06-23'
GROUP BY ALL
