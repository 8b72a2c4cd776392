-- The properties of the zone map: names, trips at both ends from 2019 to 2024, bounds in degrees.
WITH t AS (SELECT * FROM ({{conformed_trips}}) WHERE year BETWEEN 2019 AND 2024),
p AS (SELECT pu_id AS id, count(*) AS n FROM t GROUP BY pu_id),
d AS (SELECT do_id AS id, count(*) AS n FROM t GROUP BY do_id),
b AS (SELECT feature_id, min(longitude) AS west, min(latitude) AS south, max(longitude) AS east, max(latitude) AS north
      FROM ({{reproject_zone_vertices}}) GROUP BY feature_id)
SELECT CAST(s.OBJECTID AS BIGINT) AS feature_id, CAST(s.LocationID AS BIGINT) AS location_id, l.Zone AS zone, l.Borough AS borough,
       coalesce(p.n, 0) AS pickups, coalesce(d.n, 0) AS dropoffs, west, south, east, north
FROM zone_shapes s LEFT JOIN zone_lookup l ON l.LocationID = s.LocationID
LEFT JOIN p ON p.id = s.LocationID LEFT JOIN d ON d.id = s.LocationID LEFT JOIN b ON b.feature_id = s.OBJECTID
