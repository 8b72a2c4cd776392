-- Morning trips from 21 residential zones per destination, year and service.
WITH trips AS ({{conformed_trips}})
SELECT year, service, pu_id AS home_id, do_id, CAST(count(*) AS BIGINT) AS trips
FROM trips
WHERE year BETWEEN 2019 AND 2024
  AND pu_id IN (6, 9, 15, 16, 23, 53, 64, 73, 81, 92, 99, 118, 171, 172, 175, 192, 214, 252, 253, 254, 259)
  AND (hour(pickup_ts) BETWEEN 6 AND 8 OR (hour(pickup_ts) = 9 AND minute(pickup_ts) = 0))
GROUP BY ALL
