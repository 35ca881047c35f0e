-- Lines and net sales per state and day of the current period.
SELECT state, sale_date, count(*) AS line_count, sum(net) AS net_sales
FROM (${described_lines})
WHERE state IS NOT NULL AND sale_date >= DATE '2024-06-24'
GROUP BY ALL
