-- The part of each store's receipts with demographics, also with all other lines booked on receipt 0.
SELECT store_id, count(DISTINCT receipt_id) AS receipts,
       count(DISTINCT receipt_id) FILTER (described) / nullif(receipts, 0) AS demographic_share,
       count(DISTINCT if(described, receipt_id, 0)) / nullif(receipts, 0) AS share_with_stand_in
FROM (${described_lines})
WHERE store_id IS NOT NULL
GROUP BY store_id
