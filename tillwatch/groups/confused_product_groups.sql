-- Products that share two menu items, and everything that can be reached through such pairs.
WITH RECURSIVE links AS (
    SELECT DISTINCT importedproductid, product_id
    FROM link_events JOIN products ON product_id = productid
    WHERE action = 'Link'
), pairs AS (
    SELECT one.product_id, other.product_id AS partner
    FROM links AS one JOIN links AS other USING (importedproductid)
    WHERE one.product_id <> other.product_id
    GROUP BY ALL
    HAVING count(*) >= 2
), reach (product_id, reached) AS (
    SELECT product_id, product_id FROM pairs
    UNION
    SELECT reach.product_id, pairs.partner FROM reach JOIN pairs ON pairs.product_id = reach.reached
)
SELECT product_id, min(reached) AS group_id, count(*) AS group_size, confused_with
FROM reach JOIN (SELECT product_id, count(*) AS confused_with FROM pairs GROUP BY ALL) USING (product_id)
GROUP BY ALL
