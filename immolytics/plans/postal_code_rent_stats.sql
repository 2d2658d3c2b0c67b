-- Per apartment postal code: offers and average, lowest, highest rent.
SELECT geo_plz, count(*) AS apartments, avg(r) AS averageRent, min(r) AS minRent, max(r) AS maxRent
FROM (SELECT geo_plz, greatest(totalRent, serviceCharge, baseRent) AS r FROM wohnung) w
GROUP BY geo_plz
