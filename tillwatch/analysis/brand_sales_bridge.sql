-- A brand's sales in both weeks, by whether a store was gained, lost or kept.
WITH per_store AS (
    SELECT state, category, brand,
           CASE WHEN min(sale_date) >= DATE '2024-06-24' THEN 'gained'
                WHEN max(sale_date) < DATE '2024-06-24' THEN 'lost'
                ELSE 'kept' END AS fate,
           coalesce(sum(net) FILTER (sale_date < DATE '2024-06-24'), 0) AS earlier,
           coalesce(sum(net) FILTER (sale_date >= DATE '2024-06-24'), 0) AS later
    FROM (${branded_lines})
    WHERE sale_date >= DATE '2024-06-17'
    GROUP BY state, category, brand, store_id
)
SELECT state, category, brand,
       count(*) FILTER (fate = 'gained') AS gained_stores,
       count(*) FILTER (fate = 'lost') AS lost_stores,
       count(*) FILTER (fate = 'kept') AS kept_stores,
       sum(earlier) AS prior_sales, sum(later) AS current_sales,
       sum(if(fate = 'gained', later, 0)) AS gained_sales,
       sum(if(fate = 'lost', earlier, 0)) AS lost_sales,
       sum(if(fate = 'kept', later - earlier, 0)) AS kept_change
FROM per_store
GROUP BY ALL
