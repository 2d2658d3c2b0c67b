-- Per state and scrape: offers and average, lowest, highest rent.
SELECT regio1, date, count(*) AS apartments, avg(r) AS averageRent, min(r) AS minRent, max(r) AS maxRent
FROM (SELECT regio1, date, greatest(totalRent, serviceCharge, baseRent) AS r FROM wohnung) w
GROUP BY regio1, date
