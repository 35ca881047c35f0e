-- Daily product sales over all lines, marked by whether they arrived before or in the last week.
SELECT state, insights_product_key, sale_date, count(*) AS line_count, count(DISTINCT store_id) AS store_count,
       sum(net) AS net_sales,
       CASE WHEN min(loaded_at) >= TIMESTAMP '2024-06-24' THEN 'inserted'
            WHEN max(loaded_at) >= TIMESTAMP '2024-06-24' THEN 'updated'
            ELSE 'unchanged' END AS change_type
FROM (${described_lines})
WHERE state IS NOT NULL AND insights_product_key IS NOT NULL AND sale_date IS NOT NULL AND exclude_from_insights <> 1
GROUP BY state, insights_product_key, sale_date
