-- Per state and term: offer rows whose description has the term as an exact token.
SELECT state, term, count(*) AS listings FROM (
  SELECT coalesce(regio1, '') AS state, string_split(description, ' ') AS tokens FROM wohnung) w,
  (VALUES ('terrasse'), ('haustiere'), ('Villa')) terms(term)
WHERE list_contains(tokens, term)
GROUP BY state, term
