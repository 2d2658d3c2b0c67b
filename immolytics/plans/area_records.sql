-- Lookup pairs with NULL code -> 0 and NULL state -> '', deduplicated after defaulting.
SELECT DISTINCT coalesce(postalCode, 0) AS postalCode, coalesce(state, '') AS state FROM geodata
