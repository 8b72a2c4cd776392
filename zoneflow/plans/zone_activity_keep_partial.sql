-- Pickups and drop-offs per zone, year and service, 2019-2024, keeping zones
-- seen at one end only: a full outer join of the two per-end counts.
WITH trips AS ({{conformed_trips}}),
recent AS (SELECT * FROM trips WHERE year BETWEEN 2019 AND 2024),
pu AS (SELECT pu_id AS location_id, year, service, count(*) AS pickups
       FROM recent WHERE pu_id IS NOT NULL GROUP BY ALL),
dr AS (SELECT do_id AS location_id, year, service, count(*) AS dropoffs
       FROM recent WHERE do_id IS NOT NULL GROUP BY ALL)
SELECT location_id, CAST(coalesce(pickups, 0) AS BIGINT) AS pickups,
       CAST(coalesce(dropoffs, 0) AS BIGINT) AS dropoffs, year, service
FROM pu FULL OUTER JOIN dr USING (location_id, year, service)
