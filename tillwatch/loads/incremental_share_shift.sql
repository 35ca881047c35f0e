-- The stored sale dates change where the alerts come from, not what they say.
SELECT * FROM (${brand_share_shift})
