-- The default alert rules, once for each category that they watch.
WITH tiers (tier, category) AS (
    SELECT 'core', unnest(['Flower', 'Edible', 'Pre-Roll', 'Concentrates', 'Vapor Pens'])
    UNION ALL
    SELECT 'secondary', unnest(['Oil', 'Tincture & Sublingual', 'Topical', 'Beverage', 'Capsules'])
), rules (rule, tier, min_change, max_prior_rank) AS (
    VALUES ('core leader', 'core', 0.05, 10),
           ('core contender', 'core', 0.1, 30),
           ('secondary leader', 'secondary', 0.1, 10)
)
SELECT category, rule, min_change, max_prior_rank FROM tiers JOIN rules USING (tier)
