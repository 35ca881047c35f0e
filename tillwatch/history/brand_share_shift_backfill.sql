-- The brand alerts of 25 Mondays, each computed on its own from the rows loaded by that morning.
WITH mondays AS (
    SELECT unnest(generate_series(DATE '2024-01-15', DATE '2024-07-01', INTERVAL 7 DAY))::DATE AS week
), seen AS (
    SELECT * FROM mondays JOIN (${branded_sales}) ON loaded_at <= week + INTERVAL 5 HOUR
), standings AS (
    SELECT week, state, category, brand, sold_on >= week - 7 AS is_later, sum(sales) AS amount, sum(quantity) AS units,
           sum(amount) OVER market AS total, amount::DOUBLE / nullif(total, 0)::DOUBLE AS share,
           rank() OVER (market ORDER BY amount DESC NULLS FIRST, units DESC NULLS FIRST) AS place
    FROM seen
    WHERE sold_on >= week - 14
    GROUP BY week, state, category, brand, is_later
    WINDOW market AS (PARTITION BY week, state, category, is_later)
), history AS (
    SELECT week, state, category, brand, min(sold_on) AS first_sale, max(sold_on) AS last_sale FROM seen GROUP BY ALL
)
SELECT DISTINCT week, state, category, brand, later.amount AS current_sales, later.units::BIGINT AS current_quantity,
       later.share AS current_brand_category_share, later.share - earlier.share AS brand_category_share_change,
       later.amount::DOUBLE / nullif(later.units, 0) AS current_aip, first_sale, last_sale
FROM standings AS later
JOIN standings AS earlier USING (week, state, category, brand)
JOIN history USING (week, state, category, brand)
JOIN (${alert_rules}) USING (category)
WHERE later.is_later AND NOT earlier.is_later
  AND later.total <> 0 AND earlier.total <> 0 AND earlier.place <= max_prior_rank
  AND abs(later.amount * earlier.total - earlier.amount * later.total) >= min_change * abs(later.total * earlier.total)
