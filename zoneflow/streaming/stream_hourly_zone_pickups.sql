-- Pickups per wall-clock hour, pickup zone and service, late rows included.
WITH trips AS ({{conformed_trips}})
SELECT date_trunc('hour', pickup_ts) AS window_start, pu_id AS location_id, service,
       CAST(count(*) AS BIGINT) AS trips
FROM trips WHERE pu_id IS NOT NULL GROUP BY ALL
