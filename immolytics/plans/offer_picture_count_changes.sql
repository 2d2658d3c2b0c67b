-- Relisted offers whose picture count differs from the closest earlier scrape.
WITH d AS (SELECT DISTINCT scoutId, date, pictureCount,
                  list_position(['Sep18', 'May19', 'Oct19', 'Feb20'], date) AS r FROM wohnung),
h AS (SELECT *, lag(date) OVER w AS previousDate, lag(pictureCount) OVER w AS previousPictureCount
      FROM d WINDOW w AS (PARTITION BY scoutId ORDER BY r))
SELECT scoutId, date, previousDate, previousPictureCount, pictureCount FROM h
WHERE previousDate IS NOT NULL AND pictureCount IS DISTINCT FROM previousPictureCount
