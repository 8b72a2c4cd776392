-- Conformed trips where the latest delivery of each month (plain name = 0,
-- '<name> (n).parquet' = n) replaces earlier ones.
WITH d AS (
SELECT 'fhv' AS service,
       CAST(regexp_extract(source_file, 'fhv_tripdata_([0-9]{4})-(0[1-9]|1[0-2])( [(]([1-9][0-9]*)[)])?[.]parquet', 1) AS INTEGER) AS year,
       CAST(regexp_extract(source_file, 'fhv_tripdata_([0-9]{4})-(0[1-9]|1[0-2])( [(]([1-9][0-9]*)[)])?[.]parquet', 2) AS INTEGER) AS month,
       coalesce(TRY_CAST(nullif(regexp_extract(source_file, 'fhv_tripdata_([0-9]{4})-(0[1-9]|1[0-2])( [(]([1-9][0-9]*)[)])?[.]parquet', 4), '') AS BIGINT), 0) AS n,
       CASE WHEN isnan(PUlocationID) THEN NULL ELSE TRY_CAST(trunc(PUlocationID) AS BIGINT) END AS pu_id, CASE WHEN isnan(DOlocationID) THEN NULL ELSE TRY_CAST(trunc(DOlocationID) AS BIGINT) END AS do_id, CAST(pickup_datetime AS TIMESTAMP) AS pickup_ts, source_file
FROM fhv_trips
WHERE regexp_full_match(source_file, 'fhv_tripdata_([0-9]{4})-(0[1-9]|1[0-2])( [(]([1-9][0-9]*)[)])?[.]parquet')
  AND (regexp_extract(source_file, 'fhv_tripdata_([0-9]{4})-(0[1-9]|1[0-2])( [(]([1-9][0-9]*)[)])?[.]parquet', 4) = '' OR TRY_CAST(regexp_extract(source_file, 'fhv_tripdata_([0-9]{4})-(0[1-9]|1[0-2])( [(]([1-9][0-9]*)[)])?[.]parquet', 4) AS BIGINT) > 0)
UNION ALL
SELECT 'fhvhv' AS service,
       CAST(regexp_extract(source_file, 'fhvhv_tripdata_([0-9]{4})-(0[1-9]|1[0-2])( [(]([1-9][0-9]*)[)])?[.]parquet', 1) AS INTEGER) AS year,
       CAST(regexp_extract(source_file, 'fhvhv_tripdata_([0-9]{4})-(0[1-9]|1[0-2])( [(]([1-9][0-9]*)[)])?[.]parquet', 2) AS INTEGER) AS month,
       coalesce(TRY_CAST(nullif(regexp_extract(source_file, 'fhvhv_tripdata_([0-9]{4})-(0[1-9]|1[0-2])( [(]([1-9][0-9]*)[)])?[.]parquet', 4), '') AS BIGINT), 0) AS n,
       CAST(PULocationID AS BIGINT) AS pu_id, CAST(DOLocationID AS BIGINT) AS do_id, CAST(pickup_datetime AS TIMESTAMP) AS pickup_ts, source_file
FROM fhvhv_trips
WHERE regexp_full_match(source_file, 'fhvhv_tripdata_([0-9]{4})-(0[1-9]|1[0-2])( [(]([1-9][0-9]*)[)])?[.]parquet')
  AND (regexp_extract(source_file, 'fhvhv_tripdata_([0-9]{4})-(0[1-9]|1[0-2])( [(]([1-9][0-9]*)[)])?[.]parquet', 4) = '' OR TRY_CAST(regexp_extract(source_file, 'fhvhv_tripdata_([0-9]{4})-(0[1-9]|1[0-2])( [(]([1-9][0-9]*)[)])?[.]parquet', 4) AS BIGINT) > 0)
UNION ALL
SELECT 'green' AS service,
       CAST(regexp_extract(source_file, 'green_tripdata_([0-9]{4})-(0[1-9]|1[0-2])( [(]([1-9][0-9]*)[)])?[.]parquet', 1) AS INTEGER) AS year,
       CAST(regexp_extract(source_file, 'green_tripdata_([0-9]{4})-(0[1-9]|1[0-2])( [(]([1-9][0-9]*)[)])?[.]parquet', 2) AS INTEGER) AS month,
       coalesce(TRY_CAST(nullif(regexp_extract(source_file, 'green_tripdata_([0-9]{4})-(0[1-9]|1[0-2])( [(]([1-9][0-9]*)[)])?[.]parquet', 4), '') AS BIGINT), 0) AS n,
       CAST(PULocationID AS BIGINT) AS pu_id, CAST(DOLocationID AS BIGINT) AS do_id, CAST(lpep_pickup_datetime AS TIMESTAMP) AS pickup_ts, source_file
FROM green_trips
WHERE regexp_full_match(source_file, 'green_tripdata_([0-9]{4})-(0[1-9]|1[0-2])( [(]([1-9][0-9]*)[)])?[.]parquet')
  AND (regexp_extract(source_file, 'green_tripdata_([0-9]{4})-(0[1-9]|1[0-2])( [(]([1-9][0-9]*)[)])?[.]parquet', 4) = '' OR TRY_CAST(regexp_extract(source_file, 'green_tripdata_([0-9]{4})-(0[1-9]|1[0-2])( [(]([1-9][0-9]*)[)])?[.]parquet', 4) AS BIGINT) > 0)
UNION ALL
SELECT 'yellow' AS service,
       CAST(regexp_extract(source_file, 'yellow_tripdata_([0-9]{4})-(0[1-9]|1[0-2])( [(]([1-9][0-9]*)[)])?[.]parquet', 1) AS INTEGER) AS year,
       CAST(regexp_extract(source_file, 'yellow_tripdata_([0-9]{4})-(0[1-9]|1[0-2])( [(]([1-9][0-9]*)[)])?[.]parquet', 2) AS INTEGER) AS month,
       coalesce(TRY_CAST(nullif(regexp_extract(source_file, 'yellow_tripdata_([0-9]{4})-(0[1-9]|1[0-2])( [(]([1-9][0-9]*)[)])?[.]parquet', 4), '') AS BIGINT), 0) AS n,
       CAST(PULocationID AS BIGINT) AS pu_id, CAST(DOLocationID AS BIGINT) AS do_id, CAST(tpep_pickup_datetime AS TIMESTAMP) AS pickup_ts, source_file
FROM yellow_trips
WHERE regexp_full_match(source_file, 'yellow_tripdata_([0-9]{4})-(0[1-9]|1[0-2])( [(]([1-9][0-9]*)[)])?[.]parquet')
  AND (regexp_extract(source_file, 'yellow_tripdata_([0-9]{4})-(0[1-9]|1[0-2])( [(]([1-9][0-9]*)[)])?[.]parquet', 4) = '' OR TRY_CAST(regexp_extract(source_file, 'yellow_tripdata_([0-9]{4})-(0[1-9]|1[0-2])( [(]([1-9][0-9]*)[)])?[.]parquet', 4) AS BIGINT) > 0)
),
latest AS (SELECT service, year, month, max(n) AS n FROM d GROUP BY ALL)
SELECT service, year, month, pu_id, do_id, pickup_ts, source_file
FROM d JOIN latest USING (service, year, month, n)
