-- Every store that has sold a brand in a state.
SELECT DISTINCT state, brand, store_id FROM (${branded_lines})
