-- House flag texts read differently by the strict and the lenient rule.
SELECT Objekt_ID, Erfasst_am, c AS "column", v AS value FROM (
  SELECT Objekt_ID, Erfasst_am, 'Garten_mitnutzung' AS c, Garten_mitnutzung AS v FROM houses
  UNION ALL SELECT Objekt_ID, Erfasst_am, 'Terrasse', Terrasse FROM houses
  UNION ALL SELECT Objekt_ID, Erfasst_am, 'Haustiere_erlaubt', Haustiere_erlaubt FROM houses) f
WHERE coalesce(v = 'true', false) <> coalesce(lower(v) = 'true', false)
