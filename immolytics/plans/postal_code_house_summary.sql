-- Per postal code present in houses and the lookup: houses, houses with a terrace, states.
WITH a AS (SELECT DISTINCT coalesce(postalCode, 0) AS postalCode, coalesce(state, '') AS state FROM geodata),
s AS (SELECT postalCode, list_sort(list(state)) AS states FROM a GROUP BY postalCode),
h AS (SELECT coalesce(plz, 0) AS postalCode, count(*) AS houses,
             count(*) FILTER (WHERE lower(Terrasse) = 'true') AS housesWithTerrace
      FROM houses GROUP BY 1)
SELECT h.postalCode, h.houses, h.housesWithTerrace, s.states FROM h JOIN s USING (postalCode)
