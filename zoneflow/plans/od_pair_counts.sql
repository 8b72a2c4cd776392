-- Trips per origin-destination pair, year and service; null ends are values.
WITH trips AS ({{conformed_trips}})
SELECT year, service, pu_id, do_id, CAST(count(*) AS BIGINT) AS trips FROM trips GROUP BY ALL
