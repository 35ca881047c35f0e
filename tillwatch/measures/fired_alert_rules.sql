-- One row per brand alert and rule that raised it. The size of a move is judged on exact decimals.
WITH markets AS (
    SELECT *, sum(prior_sales) OVER market AS prior_total, sum(current_sales) OVER market AS current_total
    FROM (${brand_period_compare})
    WINDOW market AS (PARTITION BY state, category)
)
SELECT state, category, brand, rule, prior_rank, share_change
FROM markets JOIN (${alert_rules}) USING (category)
WHERE share_change IS NOT NULL AND prior_rank <= max_prior_rank
  AND abs(current_sales * prior_total - prior_sales * current_total) >= min_change * abs(prior_total * current_total)
