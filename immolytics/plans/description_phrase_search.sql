WITH phrases AS (SELECT unnest(['keine Haustiere', 'Wohnung mit Balkon', 'Bad mit Wanne']) AS phrase),
p AS (SELECT phrase, list_transform(regexp_extract_all(phrase, '[\p{L}\p{Nd}]+'), lambda x: lower(x)) AS wanted FROM phrases),
o AS (SELECT DISTINCT scoutId, date, list_transform(regexp_extract_all(description, '[\p{L}\p{Nd}]+'), lambda x: lower(x)) AS words
      FROM wohnung WHERE description IS NOT NULL),
hits AS (SELECT phrase, scoutId, date, list_filter(range(1, len(words) + 1), lambda i: words[i : i + len(wanted) - 1] = wanted) AS places FROM o, p)
SELECT phrase, scoutId, date, len(places)::BIGINT AS occurrences, places[1] AS position FROM hits WHERE len(places) > 0
