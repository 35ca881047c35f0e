-- Automatic links per week, predicted category and category of the linked product.
SELECT date_trunc('week', link_date_filled)::DATE AS week_start, categories.category AS predicted_category,
       products.category AS tagged_category, count(*) AS item_count,
       item_count / sum(item_count) OVER (PARTITION BY week_start, predicted_category) AS share_of_predicted,
       coalesce(predicted_category = tagged_category, false) AS agrees
FROM imported_products JOIN products USING (product_id) JOIN categories ON category_id = predicted_category_id
WHERE contains(lower(linked_by), 'autolinker') AND link_date_filled IS NOT NULL
GROUP BY week_start, predicted_category, tagged_category
