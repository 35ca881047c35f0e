-- The new-store alerts of nine Mondays, each from its own window of receipt lines.
WITH mondays AS (
    SELECT unnest(generate_series(DATE '2024-05-06', DATE '2024-07-01', INTERVAL 7 DAY))::DATE AS week
), lines AS (
    SELECT *, base_price - discount AS net,
           sum(base_price - discount) OVER (PARTITION BY week, state) AS state_sales
    FROM mondays JOIN product_sales ON transaction_date_local BETWEEN week - 30 AND week - 1
    WHERE state IS NOT NULL
), measured AS (
    SELECT week, lines.state, lines.company_id, store_id, state_sales,
           sum(net) AS store_sales, count(DISTINCT transaction_date_local::DATE) AS selling_days,
           nullif(count(DISTINCT receipt_id), 0) AS receipts,
           count(DISTINCT receipt_id) FILTER (is_delivery = 1) AS delivered,
           count(DISTINCT if(gender IN ('M', 'F') AND dob IS NOT NULL, receipt_id, 0)) AS described
    FROM lines JOIN stores USING (store_id) JOIN customers USING (customer_key)
    WHERE active = 1 AND date_created BETWEEN week - 7 AND week - 1
    GROUP BY ALL
)
SELECT week, state, company_id, store_id, if(num_stores_in_chain > 1, 'Y', 'N') AS is_chain, num_stores_in_chain,
       store_sales::DOUBLE / selling_days AS avg_daily_store_sales, state_sales::DOUBLE / 30 AS avg_daily_state_sales,
       avg_daily_store_sales / nullif(avg_daily_state_sales, 0) AS avg_daily_store_mkt_share,
       described / receipts AS perc_demo_trxns, delivered / receipts AS perc_delivery
FROM measured LEFT JOIN (${chain_size}) USING (company_id)
WHERE is_chain = 'Y' OR perc_demo_trxns > 0.25 OR perc_delivery > 0.1
   OR (store_sales * 30 - 0.05 * selling_days * state_sales) * sign(state_sales) > 0
