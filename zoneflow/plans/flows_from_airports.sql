-- Trips starting at an airport by destination, year and service, 2019-2024.
WITH trips AS ({{conformed_trips}})
SELECT year, service, do_id AS location_id, pu_id AS hub_id, CAST(count(*) AS BIGINT) AS trips
FROM trips WHERE year BETWEEN 2019 AND 2024 AND pu_id IN (1, 132, 138)
GROUP BY ALL
