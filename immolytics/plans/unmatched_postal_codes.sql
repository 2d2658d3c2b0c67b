-- Listing codes no lookup row carries, per source, with listing counts.
SELECT 'house' AS source, plz AS postalCode, count(*) AS listings FROM houses
WHERE plz IS NULL OR plz NOT IN (SELECT postalCode FROM geodata WHERE postalCode IS NOT NULL)
GROUP BY plz
UNION ALL
SELECT 'apartment', CAST(geo_plz AS BIGINT), count(*) FROM wohnung
WHERE geo_plz IS NULL OR geo_plz NOT IN (SELECT postalCode FROM geodata WHERE postalCode IS NOT NULL)
GROUP BY geo_plz
