-- Trips ending at an airport by origin, year and service, 2019-2024.
WITH trips AS ({{conformed_trips}})
SELECT year, service, pu_id AS location_id, do_id AS hub_id, CAST(count(*) AS BIGINT) AS trips
FROM trips WHERE year BETWEEN 2019 AND 2024 AND do_id IN (1, 132, 138)
GROUP BY ALL
