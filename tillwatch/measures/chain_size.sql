-- Distinct active stores per company.
SELECT company_id, count(DISTINCT store_id) AS num_stores_in_chain
FROM stores
WHERE active = 1 AND company_id IS NOT NULL
GROUP BY company_id
