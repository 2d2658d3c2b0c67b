-- The thirteen house columns of the report, three renamed.
SELECT Haustyp, Zimmer, Wohnflaeche_m2 AS Wohnflaeche, plz, Baujahr, Preis, Provision, ExactPreis,
       Terrasse, Garten_mitnutzung AS Garten, Aktuell_vermietet, Haustiere_erlaubt,
       Warmmiete_eur AS Warmmiete
FROM houses
