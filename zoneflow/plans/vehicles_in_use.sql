-- Each trip cut at midnight into one piece a day; the running sum of the pieces' ends, day by day.
WITH trips AS (
SELECT 'fhv' AS service, pickup_datetime AS a, dropOff_datetime AS b FROM (SELECT DISTINCT * FROM fhv_trips)
WHERE regexp_full_match(source_file, 'fhv_tripdata_[0-9]{4}-(0[1-9]|1[0-2])[.]parquet')
UNION ALL SELECT 'fhvhv', pickup_datetime, dropoff_datetime FROM (SELECT DISTINCT * FROM fhvhv_trips)
WHERE regexp_full_match(source_file, 'fhvhv_tripdata_[0-9]{4}-(0[1-9]|1[0-2])[.]parquet')
UNION ALL SELECT 'green', lpep_pickup_datetime, lpep_dropoff_datetime FROM (SELECT DISTINCT * FROM green_trips)
WHERE regexp_full_match(source_file, 'green_tripdata_[0-9]{4}-(0[1-9]|1[0-2])[.]parquet')
UNION ALL SELECT 'yellow', tpep_pickup_datetime, tpep_dropoff_datetime FROM (SELECT DISTINCT * FROM yellow_trips)
WHERE regexp_full_match(source_file, 'yellow_tripdata_[0-9]{4}-(0[1-9]|1[0-2])[.]parquet')),
d AS (SELECT service, a, b, unnest(generate_series(date_trunc('day', a), b - INTERVAL 1 MICROSECOND, INTERVAL 1 DAY)) AS day FROM trips WHERE b > a),
p AS (SELECT service, day, greatest(a, day) AS a, b FROM d),
e AS (SELECT service, day, a AS moment, 1 AS step FROM p UNION ALL SELECT service, day, b, -1 FROM p WHERE b < day + INTERVAL 1 DAY),
l AS (SELECT DISTINCT service, day, moment, sum(step) OVER (PARTITION BY service, day ORDER BY moment) AS level FROM e),
m AS (SELECT service, day, max(level) AS peak FROM l GROUP BY ALL)
SELECT m.service, CAST(m.day AS DATE) AS date, (SELECT count(*) FROM p WHERE p.service = m.service AND p.day = m.day) AS trips,
       CAST(m.peak AS BIGINT) AS peak_trips, min(l.moment) AS peak_ts
FROM m JOIN l ON l.service = m.service AND l.day = m.day AND l.level = m.peak GROUP BY ALL
