-- Per postal code: number of defaulted area pairs and their states, sorted.
SELECT postalCode, count(*) AS areas, list_sort(list(state)) AS states
FROM (SELECT DISTINCT coalesce(postalCode, 0) AS postalCode, coalesce(state, '') AS state FROM geodata) a
GROUP BY postalCode
