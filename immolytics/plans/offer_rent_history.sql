-- Rents per scrape of offers listed more than once, beside the previous scrape's.
WITH d AS (SELECT DISTINCT scoutId, date, totalRent, baseRent,
                  list_position(['Sep18', 'May19', 'Oct19', 'Feb20'], date) AS r FROM wohnung),
h AS (SELECT *, lag(date) OVER w AS previousDate, lag(totalRent) OVER w AS previousTotalRent,
             lag(baseRent) OVER w AS previousBaseRent, count(*) OVER (PARTITION BY scoutId) AS n
      FROM d WINDOW w AS (PARTITION BY scoutId ORDER BY r))
SELECT scoutId, date, totalRent, baseRent, previousDate, previousTotalRent, previousBaseRent FROM h WHERE n >= 2
