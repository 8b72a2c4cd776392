-- Morning trips between pickup and drop-off borough per year, 2019-2024, all services.
WITH trips AS ({{conformed_trips}})
SELECT year, p.Borough AS pu_borough, d.Borough AS do_borough, CAST(count(*) AS BIGINT) AS trips
FROM trips LEFT JOIN zone_lookup p ON p.LocationID = pu_id LEFT JOIN zone_lookup d ON d.LocationID = do_id
WHERE year BETWEEN 2019 AND 2024
  AND (hour(pickup_ts) BETWEEN 6 AND 8 OR (hour(pickup_ts) = 9 AND minute(pickup_ts) = 0))
GROUP BY ALL
