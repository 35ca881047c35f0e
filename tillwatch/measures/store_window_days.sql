-- Lines and net sales per state and day of the new-store window.
SELECT state, sale_date, count(*) AS line_count, sum(net) AS net_sales
FROM (${described_lines})
WHERE state IS NOT NULL AND transaction_date_local BETWEEN TIMESTAMP '2024-06-01' AND TIMESTAMP '2024-06-30'
GROUP BY ALL
