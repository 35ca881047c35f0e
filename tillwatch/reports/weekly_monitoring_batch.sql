-- The outcome of each report when all tables are there.
WITH sizes (report, row_count) AS (
    SELECT 'flagged_items', count(*) FROM (${flagged_items})
    UNION ALL
    SELECT 'unlink_events', count(*) FROM (${unlink_events})
    UNION ALL
    SELECT 'link_audit_sample', least(count(*), 100) FROM (${audit_candidates})
    UNION ALL
    SELECT 'brand_share_shift', count(*) FROM (${brand_share_shift})
    UNION ALL
    SELECT 'new_brand_stores', if(EXISTS (${fired_alert_rules}), count(*), NULL) FROM (${new_brand_stores})
    UNION ALL
    SELECT 'new_brand_in_state', count(*) FROM (${new_brand_in_state})
    UNION ALL
    SELECT 'new_brand_in_category', count(*) FROM (${new_brand_in_category})
    UNION ALL
    SELECT 'new_store_monitor', count(*) FROM (${new_store_monitor})
)
SELECT report, CASE WHEN row_count > 0 THEN 'published' WHEN row_count = 0 THEN 'empty' ELSE 'skipped' END AS status,
       row_count, NULL::VARCHAR AS error
FROM sizes
