-- Pickups and drop-offs per zone, year and service for fhvhv, 2019-2024, a missing id as -1.
WITH trips AS ({{conformed_trips}}),
sel AS (SELECT coalesce(pu_id, -1) AS pu, coalesce(do_id, -1) AS dr, year, service FROM trips
        WHERE year BETWEEN 2019 AND 2024 AND service IN ('fhvhv')),
pu AS (SELECT pu AS location_id, year, service, count(*) AS pickups FROM sel GROUP BY ALL),
dr AS (SELECT dr AS location_id, year, service, count(*) AS dropoffs FROM sel GROUP BY ALL)
SELECT CAST(location_id AS BIGINT) AS location_id, CAST(pickups AS BIGINT) AS pickups,
       CAST(dropoffs AS BIGINT) AS dropoffs, year, service
FROM pu JOIN dr USING (location_id, year, service)
