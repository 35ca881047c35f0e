-- Every day of a state, beside the lines of the 30 days before it.
WITH lines AS (
    SELECT state, store_id, sale_date, net FROM (${described_lines}) WHERE state IS NOT NULL AND sale_date IS NOT NULL
), calendar AS (
    SELECT state, unnest(generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY))::DATE AS today
    FROM lines
    GROUP BY state
)
SELECT calendar.state, today AS sale_date,
       coalesce(sum(net) FILTER (lines.sale_date = today), 0) AS day_sales,
       coalesce(sum(net) FILTER (lines.sale_date < today), 0) AS trailing_sales,
       trailing_sales::DOUBLE / 30 AS avg_daily_state_sales,
       count(DISTINCT store_id) FILTER (lines.sale_date < today) AS trailing_stores
FROM calendar LEFT JOIN lines ON lines.state = calendar.state AND lines.sale_date BETWEEN today - 30 AND today
GROUP BY calendar.state, today
