-- The menu items as they come back from CSV: unchanged, except that empty text is null.
SELECT * REPLACE (
    nullif(name, '') AS name, nullif(brand, '') AS brand, nullif(vendor, '') AS vendor,
    nullif(category, '') AS category, nullif(product_type, '') AS product_type, nullif(unit, '') AS unit,
    nullif(flag_comments, '') AS flag_comments, nullif(flagged_by, '') AS flagged_by,
    nullif(linked_by, '') AS linked_by
)
FROM imported_products
