-- Trips per pickup hour, service and year with the hour's share of the service's year.
WITH trips AS ({{conformed_trips}}),
h AS (SELECT service, year, CAST(hour(pickup_ts) AS INTEGER) AS hour, count(*) AS trips FROM trips GROUP BY ALL)
SELECT service, year, hour, CAST(trips AS BIGINT) AS trips,
       trips / sum(trips) OVER (PARTITION BY service, year) AS share
FROM h
