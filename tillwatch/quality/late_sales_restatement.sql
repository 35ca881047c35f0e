-- Weekly brand sales and shares without and with the rows that missed Monday's run.
WITH totals AS (
    SELECT week_start, state, category, brand, count(*) FILTER (late) AS late_rows,
           coalesce(sum(sales) FILTER (NOT late), 0) AS reported_sales, coalesce(sum(sales), 0) AS final_sales
    FROM (SELECT *, loaded_at > week_start + INTERVAL '7 days 5 hours' AS late FROM (${branded_sales}))
    GROUP BY ALL
)
SELECT *, reported_sales::DOUBLE / nullif(sum(reported_sales) OVER market, 0) AS reported_share,
       final_sales::DOUBLE / nullif(sum(final_sales) OVER market, 0) AS final_share
FROM totals
WINDOW market AS (PARTITION BY week_start, state, category)
QUALIFY late_rows > 0
