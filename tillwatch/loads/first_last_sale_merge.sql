-- Sale dates over all figures, marked by whether the last week's arrivals moved them.
WITH before AS (
    SELECT state, category, brand, min(sold_on) AS old_first, max(sold_on) AS old_last
    FROM (${branded_sales})
    WHERE loaded_at < TIMESTAMP '2024-06-24'
    GROUP BY ALL
)
SELECT state, category, brand, first_sale, last_sale,
       CASE WHEN old_first IS NULL THEN 'inserted'
            WHEN old_first <> first_sale OR old_last <> last_sale THEN 'updated'
            ELSE 'unchanged' END AS change_type
FROM (${brand_sale_dates}) LEFT JOIN before USING (state, category, brand)
