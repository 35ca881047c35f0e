-- Every logged event with whatever names are known for it.
SELECT event.eventdatepst, event.action, event.userid, app_users.name AS user_name, event.importedproductid,
       event.productid, products.product AS catalog_product, brands.name AS catalog_brand
FROM link_events AS event
LEFT JOIN app_users ON app_users.id = event.userid
LEFT JOIN products ON products.product_id = event.productid
LEFT JOIN brands USING (brand_id)
