-- Edit score of every distinct cleaned zone name against every distinct cleaned
-- population district name: round half up of 100 * (1 - distance / longer length).
WITH z AS (SELECT DISTINCT lower(regexp_replace(Zone, '^\s+|\s+$', '', 'g')) AS zone FROM zone_lookup),
d AS (SELECT DISTINCT lower(regexp_replace(Location, '^\s+|\s+$', '', 'g')) AS district
      FROM district_indicators WHERE Indicator = 'Total Population'),
p AS (SELECT zone, district, levenshtein(zone, district) AS dist,
             greatest(length(zone), length(district)) AS l
      FROM z, d
      WHERE zone IS NOT NULL AND zone <> '' AND zone <> 'n/a' AND district IS NOT NULL AND district <> '')
SELECT zone, district, CAST((200 * (l - dist) + l) // (2 * l) AS INTEGER) AS score FROM p
