WITH names AS (SELECT ['Garten_mitnutzung', 'Keller', 'Garage_Stellplatz', 'Balkon', 'Einbaukueche', 'Gaeste_WC', 'Kamin',
                       'Terrasse', 'Barrierefrei', 'Dachboden', 'Wintergarten', 'Sauna', 'Swimmingpool'] AS names),
ads AS (SELECT DISTINCT Objekt_ID, list_transform([Garten_mitnutzung, Keller, Garage_Stellplatz, Balkon, Einbaukueche, Gaeste_WC, Kamin,
                       Terrasse, Barrierefrei, Dachboden, Wintergarten, Sauna, Swimmingpool], lambda x: coalesce(lower(x) = 'true', false)) AS has
        FROM houses QUALIFY Erfasst_am = max(Erfasst_am) OVER (PARTITION BY Objekt_ID)),
combined AS (SELECT list_sum(list_transform(range(13), lambda i: CASE WHEN has[i + 1] THEN 1 << i ELSE 0 END))::BIGINT AS has, count(*) AS n
             FROM ads GROUP BY 1),
sets AS (SELECT s, sum(n) AS ads FROM range(8192) t(s), combined WHERE has & s = s GROUP BY s),
total AS (SELECT sum(n) AS total FROM combined)
SELECT list_sort(list_filter(names, lambda x, i: (s >> (i - 1)) & 1 = 1)) AS amenities, ads::BIGINT AS ads,
       ads / total / (SELECT product(one.ads / total) FROM sets one WHERE bit_count(one.s) = 1 AND one.s & sets.s = one.s) AS lift
FROM sets, total, names WHERE bit_count(s) > 1 AND ads >= 0.01 * total
