-- Conformed trips with exact repeats of raw rows removed.
WITH f AS (SELECT DISTINCT * FROM fhv_trips), h AS (SELECT DISTINCT * FROM fhvhv_trips),
g AS (SELECT DISTINCT * FROM green_trips), y AS (SELECT DISTINCT * FROM yellow_trips),
trips AS (
SELECT 'fhv' AS service, CAST(substr(source_file, 14, 4) AS INTEGER) AS year, CAST(substr(source_file, 19, 2) AS INTEGER) AS month,
       CASE WHEN isnan(PUlocationID) THEN NULL ELSE TRY_CAST(trunc(PUlocationID) AS BIGINT) END AS pu_id,
       CASE WHEN isnan(DOlocationID) THEN NULL ELSE TRY_CAST(trunc(DOlocationID) AS BIGINT) END AS do_id,
       CAST(pickup_datetime AS TIMESTAMP) AS pickup_ts, source_file
FROM f WHERE regexp_full_match(source_file, 'fhv_tripdata_[0-9]{4}-(0[1-9]|1[0-2])[.]parquet')
UNION ALL
SELECT 'fhvhv', CAST(substr(source_file, 16, 4) AS INTEGER), CAST(substr(source_file, 21, 2) AS INTEGER),
       PULocationID, DOLocationID, pickup_datetime, source_file
FROM h WHERE regexp_full_match(source_file, 'fhvhv_tripdata_[0-9]{4}-(0[1-9]|1[0-2])[.]parquet')
UNION ALL
SELECT 'green', CAST(substr(source_file, 16, 4) AS INTEGER), CAST(substr(source_file, 21, 2) AS INTEGER),
       PULocationID, DOLocationID, lpep_pickup_datetime, source_file
FROM g WHERE regexp_full_match(source_file, 'green_tripdata_[0-9]{4}-(0[1-9]|1[0-2])[.]parquet')
UNION ALL
SELECT 'yellow', CAST(substr(source_file, 17, 4) AS INTEGER), CAST(substr(source_file, 22, 2) AS INTEGER),
       PULocationID, DOLocationID, tpep_pickup_datetime, source_file
FROM y WHERE regexp_full_match(source_file, 'yellow_tripdata_[0-9]{4}-(0[1-9]|1[0-2])[.]parquet'))
SELECT service, year, month, pu_id, do_id, pickup_ts, source_file FROM trips
