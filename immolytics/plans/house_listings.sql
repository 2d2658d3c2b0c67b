-- Houses in the listing shape, each given its state from the distinct lookup pairs.
WITH areas AS (SELECT DISTINCT postalCode, state FROM geodata)
SELECT a.postalCode, a.state, h.Warmmiete_eur AS rent,
       greatest(h.Preis, h.ExactPreis) AS purchasePrice, h.Zimmer,
       coalesce(h.Garten_mitnutzung = 'true', false) AS Garten,
       coalesce(h.Terrasse = 'true', false) AS Terrasse,
       coalesce(h.Haustiere_erlaubt = 'true', false) AS Haustiere
FROM houses h LEFT JOIN areas a ON h.plz = a.postalCode
