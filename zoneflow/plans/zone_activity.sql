-- Pickups and drop-offs per zone, year and service, 2019-2024, written as two
-- aggregates joined on the zone: a zone needs both ends in its year and service.
WITH trips AS ({{conformed_trips}}),
recent AS (SELECT * FROM trips WHERE year BETWEEN 2019 AND 2024),
pu AS (SELECT pu_id AS location_id, year, service, count(*) AS pickups
       FROM recent WHERE pu_id IS NOT NULL GROUP BY ALL),
dr AS (SELECT do_id AS location_id, year, service, count(*) AS dropoffs
       FROM recent WHERE do_id IS NOT NULL GROUP BY ALL)
SELECT location_id, CAST(pickups AS BIGINT) AS pickups, CAST(dropoffs AS BIGINT) AS dropoffs, year, service
FROM pu JOIN dr USING (location_id, year, service)
