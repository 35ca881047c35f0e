-- Open flags by state, origin and age.
SELECT state,
       CASE WHEN flagged_by IS NULL THEN 'unknown'
            WHEN contains(lower(flagged_by), 'internal.example') THEN 'internal'
            ELSE 'external' END AS origin,
       CASE WHEN flagged_date IS NULL THEN 'undated'
            WHEN flagged_date >= TIMESTAMP '2024-06-24' THEN 'week'
            WHEN flagged_date >= TIMESTAMP '2024-06-01' THEN 'month'
            ELSE 'older' END AS age_band,
       count(*) AS item_count, count(*) - count(product_id) AS unlinked_items,
       count(DISTINCT store_id) AS store_count, min(flagged_date) AS oldest_flag
FROM imported_products LEFT JOIN (SELECT DISTINCT store_id, state FROM stores) USING (store_id)
WHERE flagged
GROUP BY ALL
