-- Three or more days without lines between two days on which a store sold.
WITH days AS (
    SELECT DISTINCT store_id, transaction_date_local::DATE AS sale_date FROM product_sales
)
SELECT store_id, earlier.sale_date + 1 AS gap_start, min(later.sale_date) - 1 AS gap_end,
       (gap_end - earlier.sale_date)::INT AS gap_days
FROM days AS earlier JOIN days AS later USING (store_id)
WHERE later.sale_date > earlier.sale_date
GROUP BY store_id, earlier.sale_date
HAVING gap_days >= 3
