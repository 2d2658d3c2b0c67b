-- Per distinct token: total occurrences and number of offer rows using it.
WITH t AS (SELECT row_number() OVER () AS rid, coalesce(scoutId, 0) AS scoutId, coalesce(pricetrend, 0.0) AS pricetrend,
         greatest(coalesce(totalRent, 0.0), coalesce(serviceCharge, 0.0), coalesce(baseRent, 0.0)) AS cleansedRent,
         coalesce(totalRent, 0.0) AS totalRent, coalesce(serviceCharge, 0.0) AS serviceCharge,
         coalesce(baseRent, 0.0) AS baseRent, coalesce(description, '') AS description,
         CASE WHEN coalesce(description, '') = '' THEN [''] WHEN rtrim(coalesce(description, ''), ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(coalesce(description, ''), ' '), ' ') END AS tokens,
         coalesce(regio1, '') AS state, coalesce(regio2, '') AS region2, coalesce(regio3, '') AS region3
  FROM wohnung)
SELECT w AS word, count(*) AS occurrences, count(DISTINCT rid) AS documents
FROM (SELECT rid, unnest(tokens) AS w FROM t) u GROUP BY w
