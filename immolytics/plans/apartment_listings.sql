-- Apartments in the listing shape: largest rent amount, zero price, rooms as text,
-- terrace and pets from exact lower-case description tokens.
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
FROM wohnung w LEFT JOIN areas a ON w.geo_plz = a.postalCode
