WITH c AS (SELECT DISTINCT Objekt_ID, Erfasst_am, plz FROM houses),
o AS (SELECT DISTINCT scoutId, date, geo_plz, greatest(totalRent, serviceCharge, baseRent) / livingSpace AS value
      FROM wohnung WHERE livingSpace > 0 AND greatest(totalRent, serviceCharge, baseRent) IS NOT NULL),
s AS (SELECT geo_plz, date, epoch(strptime(date, '%b%y') + INTERVAL 1 MONTH) AS known, count(*) AS offers, median(value) AS medianRent
      FROM o GROUP BY geo_plz, date)
SELECT Objekt_ID, Erfasst_am, max_by(date, known) AS scrape, coalesce(max_by(offers, known), 0) AS offers,
       max_by(medianRent, known) AS medianRent
FROM c LEFT JOIN s ON plz = geo_plz AND epoch(Erfasst_am) >= known
GROUP BY Objekt_ID, Erfasst_am
