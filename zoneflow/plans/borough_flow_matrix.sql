-- Trips between pickup and drop-off borough per year and service.
WITH trips AS ({{conformed_trips}})
SELECT year, service, p.Borough AS pu_borough, d.Borough AS do_borough, CAST(count(*) AS BIGINT) AS trips
FROM trips LEFT JOIN zone_lookup p ON p.LocationID = pu_id LEFT JOIN zone_lookup d ON d.LocationID = do_id
GROUP BY ALL
