-- Running pickups and drop-offs per zone, year and service over all years, one-sided zones kept.
WITH trips AS ({{conformed_trips}}),
pu AS (SELECT pu_id AS location_id, year, service, count(*) AS pickups FROM trips WHERE pu_id IS NOT NULL GROUP BY ALL),
dr AS (SELECT do_id AS location_id, year, service, count(*) AS dropoffs FROM trips WHERE do_id IS NOT NULL GROUP BY ALL)
SELECT location_id, year, service, CAST(coalesce(pickups, 0) AS BIGINT) AS pickups,
       CAST(coalesce(dropoffs, 0) AS BIGINT) AS dropoffs
FROM pu FULL OUTER JOIN dr USING (location_id, year, service)
