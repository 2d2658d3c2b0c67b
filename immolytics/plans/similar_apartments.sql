WITH w AS (SELECT DISTINCT scoutId, geo_plz, livingSpace AS space, greatest(totalRent, serviceCharge, baseRent) AS rent FROM wohnung
           QUALIFY strptime(date, '%b%y') = max(strptime(date, '%b%y')) OVER (PARTITION BY scoutId)),
pairs AS (SELECT a.scoutId, b.scoutId AS similarScoutId, abs(ln(a.space / b.space)) + abs(ln(a.rent / b.rent)) AS distance
          FROM w a JOIN w b ON a.geo_plz = b.geo_plz AND a.scoutId <> b.scoutId
          WHERE a.space > 0 AND a.rent > 0 AND b.space > 0 AND b.rent > 0)
SELECT scoutId, CAST(row_number() OVER (PARTITION BY scoutId ORDER BY round(distance, 12), similarScoutId) AS INTEGER) AS rank, similarScoutId, distance
FROM pairs QUALIFY rank <= 5
