-- Pickups per square mile of zone area per zone and year, all services.
WITH trips AS ({{conformed_trips}}),
a AS (SELECT location_id, sum(area_sqmi) AS area_sqmi FROM ({{zone_polygon_areas}}) GROUP BY location_id),
p AS (SELECT pu_id AS location_id, year, count(*) AS pickups FROM trips WHERE pu_id IS NOT NULL GROUP BY ALL)
SELECT location_id, year, CAST(pickups AS BIGINT) AS pickups, area_sqmi,
       CASE WHEN area_sqmi > 0 THEN pickups / area_sqmi END AS density
FROM p JOIN a USING (location_id)
