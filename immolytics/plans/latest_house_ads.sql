-- The latest capture of every house ad.
SELECT DISTINCT * FROM houses h
WHERE Erfasst_am = (SELECT max(Erfasst_am) FROM houses x WHERE x.Objekt_ID = h.Objekt_ID)
