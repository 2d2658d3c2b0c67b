-- Captures whose Preis or ExactPreis differs from the ad's previous capture.
WITH d AS (SELECT DISTINCT Objekt_ID, Erfasst_am, Preis, ExactPreis FROM houses),
h AS (SELECT *, lag(Erfasst_am) OVER w AS previousCapture, lag(Preis) OVER w AS previousPreis,
             lag(ExactPreis) OVER w AS previousExactPreis
      FROM d WINDOW w AS (PARTITION BY Objekt_ID ORDER BY Erfasst_am))
SELECT Objekt_ID, Erfasst_am AS capture, previousCapture, previousPreis, Preis, previousExactPreis, ExactPreis
FROM h WHERE previousCapture IS NOT NULL
  AND (Preis IS DISTINCT FROM previousPreis OR ExactPreis IS DISTINCT FROM previousExactPreis)
