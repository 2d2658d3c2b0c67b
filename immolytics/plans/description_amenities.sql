-- Per offer: token count and whether 'terrasse' or 'haustiere' is a token.
SELECT scoutId, len(string_split(description, ' '))::INTEGER AS tokenCount,
       coalesce(list_contains(string_split(description, ' '), 'terrasse'), false) AS Terrasse,
       coalesce(list_contains(string_split(description, ' '), 'haustiere'), false) AS Haustiere
FROM wohnung
