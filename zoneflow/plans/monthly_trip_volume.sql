-- Trips per service and delivered month.
WITH trips AS ({{conformed_trips}})
SELECT service, year, month, CAST(count(*) AS BIGINT) AS trips FROM trips GROUP BY ALL
