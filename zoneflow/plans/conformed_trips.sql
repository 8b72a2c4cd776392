-- Conformed trips of all accepted deliveries, for DuckDB over the raw tables.
-- A row is accepted when source_file is exactly its service's plain delivery
-- name; year and month come from that name; ids are truncated toward zero,
-- NaN and null giving null.
SELECT 'fhv' AS service,
       CAST(regexp_extract(source_file, '^fhv_tripdata_([0-9]{4})-([0-9]{2})', 1) AS INTEGER) AS year,
       CAST(regexp_extract(source_file, '^fhv_tripdata_([0-9]{4})-([0-9]{2})', 2) AS INTEGER) AS month,
       CASE WHEN isnan(PUlocationID) THEN NULL ELSE TRY_CAST(trunc(PUlocationID) AS BIGINT) END AS pu_id,
       CASE WHEN isnan(DOlocationID) THEN NULL ELSE TRY_CAST(trunc(DOlocationID) AS BIGINT) END AS do_id,
       CAST(pickup_datetime AS TIMESTAMP) AS pickup_ts,
       CAST(dropOff_datetime AS TIMESTAMP) AS dropoff_ts,
       source_file
FROM fhv_trips
WHERE regexp_full_match(source_file, 'fhv_tripdata_[0-9]{4}-(0[1-9]|1[0-2])[.]parquet')
UNION ALL
SELECT 'fhvhv',
       CAST(regexp_extract(source_file, '^fhvhv_tripdata_([0-9]{4})-([0-9]{2})', 1) AS INTEGER),
       CAST(regexp_extract(source_file, '^fhvhv_tripdata_([0-9]{4})-([0-9]{2})', 2) AS INTEGER),
       CAST(PULocationID AS BIGINT),
       CAST(DOLocationID AS BIGINT),
       CAST(pickup_datetime AS TIMESTAMP),
       CAST(dropoff_datetime AS TIMESTAMP),
       source_file
FROM fhvhv_trips
WHERE regexp_full_match(source_file, 'fhvhv_tripdata_[0-9]{4}-(0[1-9]|1[0-2])[.]parquet')
UNION ALL
SELECT 'green',
       CAST(regexp_extract(source_file, '^green_tripdata_([0-9]{4})-([0-9]{2})', 1) AS INTEGER),
       CAST(regexp_extract(source_file, '^green_tripdata_([0-9]{4})-([0-9]{2})', 2) AS INTEGER),
       CAST(PULocationID AS BIGINT),
       CAST(DOLocationID AS BIGINT),
       CAST(lpep_pickup_datetime AS TIMESTAMP),
       CAST(lpep_dropoff_datetime AS TIMESTAMP),
       source_file
FROM green_trips
WHERE regexp_full_match(source_file, 'green_tripdata_[0-9]{4}-(0[1-9]|1[0-2])[.]parquet')
UNION ALL
SELECT 'yellow',
       CAST(regexp_extract(source_file, '^yellow_tripdata_([0-9]{4})-([0-9]{2})', 1) AS INTEGER),
       CAST(regexp_extract(source_file, '^yellow_tripdata_([0-9]{4})-([0-9]{2})', 2) AS INTEGER),
       CAST(PULocationID AS BIGINT),
       CAST(DOLocationID AS BIGINT),
       CAST(tpep_pickup_datetime AS TIMESTAMP),
       CAST(tpep_dropoff_datetime AS TIMESTAMP),
       source_file
FROM yellow_trips
WHERE regexp_full_match(source_file, 'yellow_tripdata_[0-9]{4}-(0[1-9]|1[0-2])[.]parquet')
