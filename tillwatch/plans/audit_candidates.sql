-- All the links that the weekly audit may draw, as it would print them.
SELECT item.imported_product_id, item.name AS pos_product_name, item.category AS pos_category,
       predicted.category AS predicted_category, item.brand AS pos_brand, item.vendor AS pos_vendor,
       item.unit AS pos_package_size, tagged.product AS tagged_product_name, tagged.category AS tagged_category,
       tagged.original_brand_id AS tagged_brand,
       format('{} {}', tagged.primary_trait_value_number::VARCHAR, tagged.primary_trait_name) AS tagged_package_size,
       item.linked_by, item.link_date_filled
FROM imported_products AS item
JOIN products AS tagged USING (product_id)
JOIN categories AS predicted ON predicted.category_id = item.predicted_category_id
WHERE contains(lower(item.linked_by), 'autolinker') AND item.link_date_filled >= TIMESTAMP '2024-06-24'
