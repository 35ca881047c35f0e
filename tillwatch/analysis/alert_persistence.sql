-- Past share moves that meet an alert rule, with the brand's mean share over the next four weeks.
WITH weeks AS (
    ${weekly_share_moves}
), alerts AS (
    SELECT DISTINCT moves.* FROM (${exact_share_moves}) AS moves JOIN (${alert_rules}) USING (category)
    WHERE moved >= min_change * whole AND prior_rank <= max_prior_rank
), followed AS (
    SELECT alerts.*, least(4, (DATE '2024-06-24' - week_start) // 7)::INT AS weeks_observed, (
        SELECT coalesce(sum(later.market_share), 0) FROM weeks AS later
        WHERE later.state = alerts.state AND later.category = alerts.category AND later.brand = alerts.brand
          AND later.week_start - alerts.week_start BETWEEN 7 AND 28
    ) AS later_shares
    FROM alerts
)
SELECT week_start, state, category, brand, market_share, share_change, weeks_observed,
       later_shares / nullif(weeks_observed, 0) AS later_share,
       1 + (later_share - market_share) / share_change AS persistence
FROM followed
