-- Each company's part of a state's sales over the 30 days before the run date.
WITH companies AS (
    SELECT state, company_id, count(DISTINCT store_id) AS selling_stores, sum(net) AS net_sales,
           net_sales::DOUBLE / nullif(sum(net_sales) OVER (PARTITION BY state), 0) AS state_share
    FROM (${described_lines})
    WHERE sale_date BETWEEN DATE '2024-06-01' AND DATE '2024-06-30' AND state IS NOT NULL
    GROUP BY state, company_id
)
SELECT companies.*, coalesce(chains.num_stores_in_chain, 0) AS num_stores_in_chain,
       if(chains.num_stores_in_chain > 1, 'Y', 'N') AS is_chain
FROM companies LEFT JOIN (${chain_size}) AS chains USING (company_id)
WHERE company_id IS NOT NULL
