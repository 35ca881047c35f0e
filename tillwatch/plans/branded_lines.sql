-- The receipt lines that tell where a brand is sold.
SELECT *
FROM (${described_lines})
WHERE exclude_from_insights <> 1 AND state IS NOT NULL AND store_id IS NOT NULL AND sale_date IS NOT NULL
  AND category IS NOT NULL AND brand <> 'House Brand'
