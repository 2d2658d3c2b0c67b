-- Each description split at every space, all empty tokens kept.
SELECT scoutId, string_split(description, ' ') AS tokens FROM wohnung
