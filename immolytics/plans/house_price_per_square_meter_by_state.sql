-- Per lookup state: purchase price per square metre of living area.
WITH areas AS (SELECT DISTINCT postalCode, state FROM geodata),
h AS (SELECT plz, greatest(Preis, ExactPreis) AS price, Wohnflaeche_m2 FROM houses
      WHERE greatest(Preis, ExactPreis) IS NOT NULL AND Wohnflaeche_m2 > 0)
SELECT a.state, count(*) AS houses, avg(price / Wohnflaeche_m2) AS averagePricePerSqm,
       min(price / Wohnflaeche_m2) AS minPricePerSqm, max(price / Wohnflaeche_m2) AS maxPricePerSqm
FROM h LEFT JOIN areas a ON h.plz = a.postalCode
GROUP BY a.state
