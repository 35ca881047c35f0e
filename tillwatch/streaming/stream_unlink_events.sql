-- Every logged unlink with its user, item, state and former product.
SELECT person.name AS user_name, event.action, event.eventdatepst, event.unlinksource, event.importedproductid,
       store.state, item.name AS imported_product_name, item.vendor AS ip_vendor,
       item.product_type AS ip_product_type, item.category AS ip_category, item.brand AS ip_brand,
       item.unit AS ip_unit, item.link_date, item.linked_by,
       former.product AS catalog_product, maker.name AS catalog_brand, former.primary_trait_value,
       former.category AS catalog_category, former.segment AS catalog_segment,
       coalesce(item.link_date < event.eventdatepst, false)::INT AS link_first_flag
FROM link_events AS event
JOIN app_users AS person ON person.id = event.userid
JOIN imported_products AS item ON item.imported_product_id = event.importedproductid
JOIN stores AS store ON store.store_id = item.store_id
LEFT JOIN products AS former ON former.product_id = event.productid
LEFT JOIN brands AS maker ON maker.brand_id = former.brand_id
WHERE event.action = 'Unlink'
