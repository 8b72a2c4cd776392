-- One row per delivered file of each raw table.
SELECT 'fhv_trips' AS source_table, source_file, 'fhv' AS service,
       CASE WHEN regexp_full_match(source_file, 'fhv_tripdata_[0-9]{4}-(0[1-9]|1[0-2])[.]parquet')
            THEN CAST(substr(source_file, 14, 4) AS INTEGER) END AS year,
       CASE WHEN regexp_full_match(source_file, 'fhv_tripdata_[0-9]{4}-(0[1-9]|1[0-2])[.]parquet')
            THEN CAST(substr(source_file, 19, 2) AS INTEGER) END AS month,
       regexp_full_match(source_file, 'fhv_tripdata_[0-9]{4}-(0[1-9]|1[0-2])[.]parquet') AS accepted,
       CAST(count(*) AS BIGINT) AS rows, min(pickup_datetime) AS first_pickup, max(pickup_datetime) AS last_pickup
FROM fhv_trips GROUP BY source_file
UNION ALL
SELECT 'fhvhv_trips' AS source_table, source_file, 'fhvhv' AS service,
       CASE WHEN regexp_full_match(source_file, 'fhvhv_tripdata_[0-9]{4}-(0[1-9]|1[0-2])[.]parquet')
            THEN CAST(substr(source_file, 16, 4) AS INTEGER) END AS year,
       CASE WHEN regexp_full_match(source_file, 'fhvhv_tripdata_[0-9]{4}-(0[1-9]|1[0-2])[.]parquet')
            THEN CAST(substr(source_file, 21, 2) AS INTEGER) END AS month,
       regexp_full_match(source_file, 'fhvhv_tripdata_[0-9]{4}-(0[1-9]|1[0-2])[.]parquet') AS accepted,
       CAST(count(*) AS BIGINT) AS rows, min(pickup_datetime) AS first_pickup, max(pickup_datetime) AS last_pickup
FROM fhvhv_trips GROUP BY source_file
UNION ALL
SELECT 'green_trips' AS source_table, source_file, 'green' AS service,
       CASE WHEN regexp_full_match(source_file, 'green_tripdata_[0-9]{4}-(0[1-9]|1[0-2])[.]parquet')
            THEN CAST(substr(source_file, 16, 4) AS INTEGER) END AS year,
       CASE WHEN regexp_full_match(source_file, 'green_tripdata_[0-9]{4}-(0[1-9]|1[0-2])[.]parquet')
            THEN CAST(substr(source_file, 21, 2) AS INTEGER) END AS month,
       regexp_full_match(source_file, 'green_tripdata_[0-9]{4}-(0[1-9]|1[0-2])[.]parquet') AS accepted,
       CAST(count(*) AS BIGINT) AS rows, min(lpep_pickup_datetime) AS first_pickup, max(lpep_pickup_datetime) AS last_pickup
FROM green_trips GROUP BY source_file
UNION ALL
SELECT 'yellow_trips' AS source_table, source_file, 'yellow' AS service,
       CASE WHEN regexp_full_match(source_file, 'yellow_tripdata_[0-9]{4}-(0[1-9]|1[0-2])[.]parquet')
            THEN CAST(substr(source_file, 17, 4) AS INTEGER) END AS year,
       CASE WHEN regexp_full_match(source_file, 'yellow_tripdata_[0-9]{4}-(0[1-9]|1[0-2])[.]parquet')
            THEN CAST(substr(source_file, 22, 2) AS INTEGER) END AS month,
       regexp_full_match(source_file, 'yellow_tripdata_[0-9]{4}-(0[1-9]|1[0-2])[.]parquet') AS accepted,
       CAST(count(*) AS BIGINT) AS rows, min(tpep_pickup_datetime) AS first_pickup, max(tpep_pickup_datetime) AS last_pickup
FROM yellow_trips GROUP BY source_file
