-- Offers whose description has the token 'terrasse'.
SELECT scoutId, geo_plz, regio1, description FROM wohnung
WHERE list_contains(string_split(description, ' '), 'terrasse')
