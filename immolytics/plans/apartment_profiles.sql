-- Per offer row: defaulted amounts, cleansed rent, regions and the word map of the description.
WITH t AS (SELECT row_number() OVER () AS rid, coalesce(scoutId, 0) AS scoutId, coalesce(pricetrend, 0.0) AS pricetrend,
         greatest(coalesce(totalRent, 0.0), coalesce(serviceCharge, 0.0), coalesce(baseRent, 0.0)) AS cleansedRent,
         coalesce(totalRent, 0.0) AS totalRent, coalesce(serviceCharge, 0.0) AS serviceCharge,
         coalesce(baseRent, 0.0) AS baseRent, coalesce(description, '') AS description,
         CASE WHEN coalesce(description, '') = '' THEN [''] WHEN rtrim(coalesce(description, ''), ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(coalesce(description, ''), ' '), ' ') END AS tokens,
         coalesce(regio1, '') AS state, coalesce(regio2, '') AS region2, coalesce(regio3, '') AS region3
  FROM wohnung),
m AS (SELECT rid, map_from_entries(list({'k': w, 'v': n})) AS wordMap
  FROM (SELECT rid, w, count(*)::INTEGER AS n FROM (SELECT rid, unnest(tokens) AS w FROM t) u GROUP BY rid, w) c
  GROUP BY rid)
SELECT t.scoutId, t.pricetrend, t.cleansedRent, t.totalRent, t.serviceCharge, t.baseRent, t.description,
       coalesce(m.wordMap, MAP {}::MAP(VARCHAR, INTEGER)) AS wordMap, len(t.tokens)::INTEGER AS totalWordCount,
       t.state, t.region2, t.region3
FROM t LEFT JOIN m USING (rid)
