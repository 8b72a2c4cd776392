-- Drop-offs minus pickups per zone and year, all services.
WITH trips AS ({{conformed_trips}}),
pu AS (SELECT pu_id AS location_id, year, count(*) AS pickups FROM trips WHERE pu_id IS NOT NULL GROUP BY ALL),
dr AS (SELECT do_id AS location_id, year, count(*) AS dropoffs FROM trips WHERE do_id IS NOT NULL GROUP BY ALL)
SELECT location_id, year, CAST(coalesce(pickups, 0) AS BIGINT) AS pickups,
       CAST(coalesce(dropoffs, 0) AS BIGINT) AS dropoffs,
       CAST(coalesce(dropoffs, 0) - coalesce(pickups, 0) AS BIGINT) AS net
FROM pu FULL OUTER JOIN dr USING (location_id, year)
