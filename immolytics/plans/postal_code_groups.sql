-- Houses and areas per postal code present on both sides; NULL codes meet at 0.
WITH r AS (SELECT coalesce(Zimmer, '') AS Zimmer, coalesce(Warmmiete_eur, 0.0) AS Warmmiete, coalesce(plz, 0) AS plz, coalesce(Preis, 0.0) AS Preis, coalesce(ExactPreis, 0.0) AS ExactPreis, coalesce(lower(Terrasse) = 'true', false) AS Terrasse, coalesce(lower(Garten_mitnutzung) = 'true', false) AS Garten, coalesce(lower(Haustiere_erlaubt) = 'true', false) AS Haustiere FROM houses),
h AS (SELECT plz AS postalCode,
             list_sort(list({'Zimmer': Zimmer, 'Warmmiete': Warmmiete, 'plz': plz, 'Preis': Preis,
                             'ExactPreis': ExactPreis, 'Terrasse': Terrasse, 'Garten': Garten,
                             'Haustiere': Haustiere})) AS houses
      FROM r GROUP BY plz),
a AS (SELECT postalCode, list_sort(list({'postalCode': postalCode, 'state': state})) AS areas
      FROM (SELECT DISTINCT coalesce(postalCode, 0) AS postalCode, coalesce(state, '') AS state FROM geodata) d
      GROUP BY postalCode)
SELECT h.postalCode, h.houses, a.areas FROM h JOIN a USING (postalCode)
