-- House ads as fixed records with NULLs defaulted and lenient flags.
SELECT coalesce(Zimmer, '') AS Zimmer, coalesce(Warmmiete_eur, 0.0) AS Warmmiete,
       coalesce(plz, 0) AS plz, coalesce(Preis, 0.0) AS Preis, coalesce(ExactPreis, 0.0) AS ExactPreis,
       coalesce(lower(Terrasse) = 'true', false) AS Terrasse,
       coalesce(lower(Garten_mitnutzung) = 'true', false) AS Garten,
       coalesce(lower(Haustiere_erlaubt) = 'true', false) AS Haustiere
FROM houses
