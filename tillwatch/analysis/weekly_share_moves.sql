-- Every finished week of a brand beside its week before.
WITH weeks AS (
    SELECT * FROM (${weekly_brand_ranking}) WHERE week_start < DATE '2024-07-01'
)
SELECT later.*, later.market_share - earlier.market_share AS share_change, earlier.brand_rank AS prior_rank
FROM weeks AS later
LEFT JOIN weeks AS earlier
  ON (earlier.state, earlier.category, earlier.brand) = (later.state, later.category, later.brand)
 AND earlier.week_start = later.week_start - 7
