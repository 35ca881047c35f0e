-- Sales and units of the brands that sold in both weeks.
WITH figures AS (
    ${branded_sales}
), earlier AS (
    SELECT state, category, brand, sum(sales) AS prior_sales, sum(quantity)::BIGINT AS prior_quantity
    FROM figures WHERE is_prior GROUP BY ALL
), later AS (
    SELECT state, category, brand, sum(sales) AS current_sales, sum(quantity)::BIGINT AS current_quantity
    FROM figures WHERE is_current GROUP BY ALL
)
SELECT state, category, brand, prior_sales, current_sales, prior_quantity, current_quantity,
       (current_sales - prior_sales)::DOUBLE / nullif(abs(prior_sales), 0) AS sales_growth
FROM earlier JOIN later USING (state, category, brand)
