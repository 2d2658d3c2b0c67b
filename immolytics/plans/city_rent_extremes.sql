-- Offers at their city's highest or lowest rent, city taken from the offer.
SELECT scoutId, regio2, rent, cityRentMax, cityRentMin FROM (
  SELECT scoutId, regio2, rent, max(rent) OVER w AS cityRentMax, min(rent) OVER w AS cityRentMin
  FROM (SELECT scoutId, regio2, greatest(totalRent, serviceCharge, baseRent) AS rent FROM wohnung) o
  WINDOW w AS (PARTITION BY regio2)) s
WHERE rent = cityRentMax OR rent = cityRentMin
