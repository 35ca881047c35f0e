-- Alerts per category under each of twelve trial rules.
WITH moves AS (
    SELECT *, unnest([2, 5, 10, 20]) AS min_change_points FROM (${exact_share_moves})
), trials AS (
    SELECT *, 100 * moved >= min_change_points * whole AND prior_rank <= max_prior_rank AS fires
    FROM (SELECT *, unnest([5, 10, 30]) AS max_prior_rank FROM moves)
)
SELECT category, min_change_points, max_prior_rank, count(*) FILTER (fires) AS alert_count,
       count(DISTINCT brand) FILTER (fires) AS alerted_brands,
       count(DISTINCT week_start) FILTER (fires) AS alerted_weeks
FROM trials
GROUP BY ALL
