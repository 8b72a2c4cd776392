-- Pickups and drop-offs per zone, service and delivered month, one-sided zones kept.
WITH trips AS ({{conformed_trips}}),
pu AS (SELECT pu_id AS location_id, service, year, month, count(*) AS pickups
       FROM trips WHERE pu_id IS NOT NULL GROUP BY ALL),
dr AS (SELECT do_id AS location_id, service, year, month, count(*) AS dropoffs
       FROM trips WHERE do_id IS NOT NULL GROUP BY ALL)
SELECT location_id, service, year, month, CAST(coalesce(pickups, 0) AS BIGINT) AS pickups,
       CAST(coalesce(dropoffs, 0) AS BIGINT) AS dropoffs
FROM pu FULL OUTER JOIN dr USING (location_id, service, year, month)
