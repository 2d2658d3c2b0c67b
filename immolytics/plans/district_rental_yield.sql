WITH areas AS (SELECT DISTINCT postalCode, landkreis FROM geodata WHERE landkreis IS NOT NULL),
h AS (SELECT landkreis, count(*) AS houses, median(greatest(Preis, ExactPreis) / Wohnflaeche_m2) AS medianPrice
      FROM houses JOIN areas ON plz = postalCode
      WHERE greatest(Preis, ExactPreis) > 1 AND Wohnflaeche_m2 > 0 GROUP BY landkreis),
w AS (SELECT landkreis, count(*) AS apartments, median(greatest(totalRent, serviceCharge, baseRent) / livingSpace) AS medianRent
      FROM wohnung JOIN areas ON geo_plz = postalCode
      WHERE greatest(totalRent, serviceCharge, baseRent) IS NOT NULL AND livingSpace > 0 GROUP BY landkreis)
SELECT landkreis, houses, apartments, medianPrice, medianRent, 12 * medianRent / medianPrice AS grossYield
FROM h JOIN w USING (landkreis)
