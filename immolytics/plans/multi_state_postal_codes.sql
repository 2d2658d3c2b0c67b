-- Postal codes assigned to at least two distinct non-NULL state texts.
SELECT postalCode, count(DISTINCT state) AS stateCount, list_sort(list(DISTINCT state)) AS states
FROM geodata WHERE postalCode IS NOT NULL AND state IS NOT NULL
GROUP BY postalCode HAVING count(DISTINCT state) >= 2
