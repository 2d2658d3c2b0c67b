WITH offers AS (
  SELECT DISTINCT scoutId, date, regio1, greatest(totalRent, serviceCharge, baseRent) AS rent, livingSpace,
         greatest(totalRent, serviceCharge, baseRent) / livingSpace AS rentPerSquareMeter
  FROM wohnung WHERE greatest(totalRent, serviceCharge, baseRent) IS NOT NULL AND livingSpace > 0),
typical AS (
  SELECT regio1, quantile_cont(rentPerSquareMeter, 0.25) AS lowerQuartile, quantile_cont(rentPerSquareMeter, 0.75) AS upperQuartile
  FROM offers GROUP BY regio1)
SELECT o.*, lowerQuartile, upperQuartile
FROM offers o JOIN typical t ON o.regio1 IS NOT DISTINCT FROM t.regio1
WHERE rentPerSquareMeter > 3 * upperQuartile OR rentPerSquareMeter < lowerQuartile / 3
