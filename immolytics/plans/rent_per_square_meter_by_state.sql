-- Per state as written and scrape: total rent per square metre of living space.
SELECT regio1, date, count(*) AS offers, avg(totalRent / livingSpace) AS averageRentPerSqm,
       min(totalRent / livingSpace) AS minRentPerSqm, max(totalRent / livingSpace) AS maxRentPerSqm
FROM wohnung WHERE totalRent IS NOT NULL AND livingSpace > 0
GROUP BY regio1, date
