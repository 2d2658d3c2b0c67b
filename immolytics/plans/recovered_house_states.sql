WITH ads AS (SELECT DISTINCT Objekt_ID, Ortschaft, plz FROM houses QUALIFY Erfasst_am = max(Erfasst_am) OVER (PARTITION BY Objekt_ID)),
lost AS (SELECT Objekt_ID, Ortschaft FROM ads WHERE plz IS NULL OR plz NOT IN (SELECT postalCode FROM geodata WHERE postalCode IS NOT NULL)),
near AS (SELECT o.Ortschaft, ort, levenshtein(lower(o.Ortschaft), lower(ort)) AS distance
         FROM (SELECT DISTINCT Ortschaft FROM lost) o, (SELECT DISTINCT ort FROM geodata)
         WHERE levenshtein(lower(o.Ortschaft), lower(ort)) <= 2
         QUALIFY distance = min(distance) OVER (PARTITION BY o.Ortschaft)),
found AS (SELECT Ortschaft, distance, list_sort(list(DISTINCT ort)) AS places,
                 list_sort(coalesce(list(DISTINCT state) FILTER (WHERE state IS NOT NULL), [])) AS states
          FROM near JOIN geodata USING (ort) GROUP BY Ortschaft, distance)
SELECT Objekt_ID, Ortschaft, distance::INTEGER AS distance, coalesce(places, []) AS places, coalesce(states, []) AS states,
       CASE WHEN len(states) = 1 THEN states[1] END AS state
FROM lost LEFT JOIN found USING (Ortschaft)
