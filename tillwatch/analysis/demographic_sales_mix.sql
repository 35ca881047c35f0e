-- A market's buyers and sales by gender and age band.
WITH aged AS (
    SELECT state, category, customer_key, net, if(gender IN ('M', 'F'), gender, 'unknown') AS gender,
           year(age(TIMESTAMP '2024-07-01', dob::TIMESTAMP)) AS years
    FROM (${described_lines})
    WHERE state IS NOT NULL AND exclude_from_insights <> 1 AND category IS NOT NULL
)
SELECT state, category, gender,
       CASE WHEN years BETWEEN 18 AND 29 THEN '18-29' WHEN years BETWEEN 30 AND 44 THEN '30-44'
            WHEN years BETWEEN 45 AND 59 THEN '45-59' WHEN years BETWEEN 60 AND 110 THEN '60-110'
            ELSE 'unknown' END AS age_band,
       count(DISTINCT customer_key) AS customer_count, sum(net) AS net_sales,
       net_sales::DOUBLE / nullif(sum(net_sales) OVER (PARTITION BY state, category), 0) AS sales_share
FROM aged
GROUP BY state, category, gender, age_band
