-- Average item prices of both weeks, and the price index over products that sold in both.
WITH per_product AS (
    SELECT state, category, brand, bool_or(is_prior) AS in_prior, bool_or(is_current) AS in_current,
           sum(sales) FILTER (is_prior) AS old_sales, sum(quantity) FILTER (is_prior) AS old_units,
           sum(sales) FILTER (is_current) AS new_sales, sum(quantity) FILTER (is_current) AS new_units,
           old_sales > 0 AND old_units > 0 AND new_sales > 0 AND new_units > 0 AS comparable
    FROM (${branded_sales})
    GROUP BY state, category, brand, insights_product_key
)
SELECT state, category, brand,
       sum(old_sales)::DOUBLE / nullif(sum(old_units), 0) AS prior_aip,
       sum(new_sales)::DOUBLE / nullif(sum(new_units), 0) AS current_aip,
       count(*) FILTER (comparable) AS comparable_products,
       sum(new_sales::DOUBLE / nullif(new_units, 0) * old_units) FILTER (comparable)
           / sum(old_sales) FILTER (comparable) AS price_index
FROM per_product
GROUP BY state, category, brand
HAVING bool_or(in_prior) AND bool_or(in_current)
