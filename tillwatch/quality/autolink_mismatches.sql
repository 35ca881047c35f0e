-- Automatic links whose typed brand or package size differs from the catalogue's.
WITH parsed AS (
    SELECT imported_product_id, product_id,
           nullif(trim(lower(item.brand), ' '), '') <> nullif(trim(lower(brands.name), ' '), '') AS brand_mismatch,
           regexp_extract(
               trim(lower(item.unit), ' '), '\A([0-9]{1,9}(?:\.[0-9]{1,6})?) *(g|mg|ml|ct)\z', ['amount', 'unit']
           ) AS typed,
           primary_trait_value_number::DECIMAL(24, 6) AS amount, trim(lower(primary_trait_name), ' ') AS unit
    FROM imported_products AS item JOIN products USING (product_id) LEFT JOIN brands USING (brand_id)
    WHERE contains(lower(linked_by), 'autolinker')
)
SELECT imported_product_id, product_id, brand_mismatch,
       CASE WHEN typed.unit <> '' AND amount IS NOT NULL AND unit IN ('g', 'mg', 'ml', 'ct') THEN
           if(typed.unit = 'g', 'mg', typed.unit) <> if(unit = 'g', 'mg', unit)
           OR typed.amount::DECIMAL(24, 6) * if(typed.unit = 'g', 1000, 1) <> amount * if(unit = 'g', 1000, 1)
       END AS size_mismatch
FROM parsed
WHERE brand_mismatch OR size_mismatch
