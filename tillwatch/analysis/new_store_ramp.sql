-- Sales per month of joining and week since.
WITH starts AS (
    SELECT store_id, min(date_created) AS started, date_trunc('month', started)::DATE AS cohort_month,
           count(*) OVER (PARTITION BY cohort_month) AS cohort_stores
    FROM stores
    GROUP BY store_id
)
SELECT cohort_month, ((sale_date - started) // 7)::INT AS week_of_life, cohort_stores,
       count(DISTINCT store_id) AS selling_stores, sum(net) AS net_sales,
       net_sales::DOUBLE / selling_stores AS sales_per_store
FROM (${described_lines}) JOIN starts USING (store_id)
WHERE sale_date >= started
GROUP BY cohort_month, week_of_life, cohort_stores
