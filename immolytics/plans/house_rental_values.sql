WITH h AS (SELECT DISTINCT Objekt_ID, plz, greatest(Preis, ExactPreis) AS price, Wohnflaeche_m2 AS area FROM houses
           QUALIFY Erfasst_am = max(Erfasst_am) OVER (PARTITION BY Objekt_ID)),
w AS (SELECT DISTINCT scoutId, geo_plz, greatest(totalRent, serviceCharge, baseRent) / livingSpace AS value,
             livingSpace > 0 AND greatest(totalRent, serviceCharge, baseRent) IS NOT NULL AS counts FROM wohnung
      QUALIFY strptime(date, '%b%y') = max(strptime(date, '%b%y')) OVER (PARTITION BY scoutId)),
places AS (SELECT DISTINCT postalCode AS code, lat, lon FROM geodata WHERE postalCode IS NOT NULL),
near AS (SELECT DISTINCT a.code AS plz, b.code AS other FROM places a JOIN places b
         ON b.lat BETWEEN a.lat - 0.1 AND a.lat + 0.1 AND 2 * 6371 * asin(sqrt(
            pow(sin(radians(a.lat - b.lat) / 2), 2)
            + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(a.lon - b.lon) / 2), 2))) <= 10),
rents AS (SELECT plz, count(*) AS apartments, median(value) AS medianRent
          FROM (SELECT DISTINCT plz FROM h) JOIN near USING (plz) JOIN w ON geo_plz = other WHERE counts GROUP BY plz)
SELECT Objekt_ID, coalesce(apartments, 0) AS apartments, medianRent,
       CASE WHEN price > 1 AND area > 0 THEN 12 * medianRent * area / price END AS grossYield
FROM h LEFT JOIN rents USING (plz)
