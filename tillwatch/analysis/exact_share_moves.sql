-- Every change in a brand's weekly share, with its size as the exact fraction `moved` over `whole`.
WITH weeks AS (
    SELECT *, sum(total_sales) OVER (PARTITION BY week_start, state, category) AS market_sales
    FROM (${weekly_share_moves})
)
SELECT later.*, abs(later.market_sales * earlier.market_sales) AS whole,
       abs(later.total_sales * earlier.market_sales - earlier.total_sales * later.market_sales) AS moved
FROM weeks AS later JOIN weeks AS earlier USING (state, category, brand)
WHERE later.week_start = earlier.week_start + 7 AND later.share_change IS NOT NULL
