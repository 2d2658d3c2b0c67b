-- Houses at their state's highest or lowest purchase price.
SELECT * FROM (SELECT *,
       avg(purchasePrice) OVER w AS statePurchasePriceAverage,
       max(purchasePrice) OVER w AS statePurchasePriceMax,
       min(purchasePrice) OVER w AS statePurchasePriceMin,
       avg(rent) OVER w AS stateRentAverage,
       max(rent) OVER w AS stateRentMax,
       min(rent) OVER w AS stateRentMin
FROM (WITH areas AS (SELECT DISTINCT postalCode, state FROM geodata)
SELECT a.postalCode, a.state, h.Warmmiete_eur AS rent,
       greatest(h.Preis, h.ExactPreis) AS purchasePrice, h.Zimmer,
       coalesce(h.Garten_mitnutzung = 'true', false) AS Garten,
       coalesce(h.Terrasse = 'true', false) AS Terrasse,
       coalesce(h.Haustiere_erlaubt = 'true', false) AS Haustiere
FROM houses h LEFT JOIN areas a ON h.plz = a.postalCode) l
WINDOW w AS (PARTITION BY state)) s
WHERE purchasePrice = statePurchasePriceMax OR purchasePrice = statePurchasePriceMin
