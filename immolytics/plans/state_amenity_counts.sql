-- Per source and state: listings with a garden, a terrace, pets.
SELECT source, state, count(*) AS listings, count(*) FILTER (WHERE Garten) AS withGarden,
       count(*) FILTER (WHERE Terrasse) AS withTerrace, count(*) FILTER (WHERE Haustiere) AS withPets
FROM (SELECT 'house' AS source, * FROM (WITH areas AS (SELECT DISTINCT postalCode, state FROM geodata)
SELECT a.postalCode, a.state, h.Warmmiete_eur AS rent,
       greatest(h.Preis, h.ExactPreis) AS purchasePrice, h.Zimmer,
       coalesce(h.Garten_mitnutzung = 'true', false) AS Garten,
       coalesce(h.Terrasse = 'true', false) AS Terrasse,
       coalesce(h.Haustiere_erlaubt = 'true', false) AS Haustiere
FROM houses h LEFT JOIN areas a ON h.plz = a.postalCode) hl
      UNION ALL SELECT 'apartment', * FROM (-- terrace and pets from exact lower-case description tokens.
WITH areas AS (SELECT DISTINCT postalCode, state FROM geodata)
SELECT a.postalCode, a.state,
       greatest(w.totalRent, w.serviceCharge, w.baseRent) AS rent,
       0.0::DOUBLE AS purchasePrice,
       CASE WHEN w.noRooms IS NULL THEN NULL
            WHEN w.noRooms = floor(w.noRooms) THEN CAST(CAST(w.noRooms AS BIGINT) AS VARCHAR) || '.0'
            ELSE CAST(w.noRooms AS VARCHAR) END AS Zimmer,
       w.garden AS Garten,
       coalesce(list_contains(string_split(w.description, ' '), 'terrasse'), false) AS Terrasse,
       coalesce(list_contains(string_split(w.description, ' '), 'haustiere'), false) AS Haustiere
FROM wohnung w LEFT JOIN areas a ON w.geo_plz = a.postalCode) al) l
GROUP BY source, state
