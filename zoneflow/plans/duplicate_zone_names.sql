-- Cleaned zone names shared by several zone ids.
WITH z AS (SELECT lower(regexp_replace(Zone, '^\s+|\s+$', '', 'g')) AS zone, CAST(LocationID AS BIGINT) AS id
           FROM zone_lookup WHERE Zone IS NOT NULL)
SELECT zone, list(id ORDER BY id) AS ids, CAST(count(*) AS INTEGER) AS id_count
FROM z GROUP BY zone HAVING count(*) >= 2
