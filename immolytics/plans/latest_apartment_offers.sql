-- The most recent scrape (Sep18 < May19 < Oct19 < Feb20) of every apartment offer.
WITH r AS (SELECT *, list_position(['Sep18', 'May19', 'Oct19', 'Feb20'], date) AS __rank FROM wohnung)
SELECT DISTINCT * EXCLUDE (__rank) FROM r
WHERE __rank = (SELECT max(list_position(['Sep18', 'May19', 'Oct19', 'Feb20'], x.date)) FROM wohnung x WHERE x.scoutId = r.scoutId)
