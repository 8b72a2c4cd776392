-- Quality counts per accepted delivery file; repeats count rows beyond the
-- first among raw rows equal in every column.
SELECT service, source_file, year, month, rows, coalesce(null_pu, 0) AS null_pu, coalesce(null_do, 0) AS null_do,
       repeats, coalesce(outside_month, 0) AS outside_month, coalesce(drop_before_pickup, 0) AS drop_before_pickup,
       coalesce(null_dropoff, 0) AS null_dropoff
FROM (
SELECT 'fhv' AS service, source_file,
       CAST(substr(source_file, 14, 4) AS INTEGER) AS year,
       CAST(substr(source_file, 19, 2) AS INTEGER) AS month,
       CAST(sum(n) AS BIGINT) AS rows,
       CAST(sum(n) FILTER (WHERE (PUlocationID IS NULL OR isnan(PUlocationID))) AS BIGINT) AS null_pu,
       CAST(sum(n) FILTER (WHERE (DOlocationID IS NULL OR isnan(DOlocationID))) AS BIGINT) AS null_do,
       CAST(sum(n - 1) AS BIGINT) AS repeats,
       CAST(sum(n) FILTER (WHERE pickup_datetime < make_timestamp(CAST(substr(source_file, 14, 4) AS BIGINT), CAST(substr(source_file, 19, 2) AS BIGINT), 1, 0, 0, 0)
                        OR pickup_datetime >= make_timestamp(CAST(substr(source_file, 14, 4) AS BIGINT), CAST(substr(source_file, 19, 2) AS BIGINT), 1, 0, 0, 0) + INTERVAL 1 MONTH) AS BIGINT) AS outside_month,
       CAST(sum(n) FILTER (WHERE dropOff_datetime < pickup_datetime) AS BIGINT) AS drop_before_pickup,
       CAST(sum(n) FILTER (WHERE dropOff_datetime IS NULL) AS BIGINT) AS null_dropoff
FROM (SELECT *, count(*) AS n FROM fhv_trips
      WHERE regexp_full_match(source_file, 'fhv_tripdata_[0-9]{4}-(0[1-9]|1[0-2])[.]parquet')
      GROUP BY ALL)
GROUP BY source_file
UNION ALL
SELECT 'fhvhv' AS service, source_file,
       CAST(substr(source_file, 16, 4) AS INTEGER) AS year,
       CAST(substr(source_file, 21, 2) AS INTEGER) AS month,
       CAST(sum(n) AS BIGINT) AS rows,
       CAST(sum(n) FILTER (WHERE PULocationID IS NULL) AS BIGINT) AS null_pu,
       CAST(sum(n) FILTER (WHERE DOLocationID IS NULL) AS BIGINT) AS null_do,
       CAST(sum(n - 1) AS BIGINT) AS repeats,
       CAST(sum(n) FILTER (WHERE pickup_datetime < make_timestamp(CAST(substr(source_file, 16, 4) AS BIGINT), CAST(substr(source_file, 21, 2) AS BIGINT), 1, 0, 0, 0)
                        OR pickup_datetime >= make_timestamp(CAST(substr(source_file, 16, 4) AS BIGINT), CAST(substr(source_file, 21, 2) AS BIGINT), 1, 0, 0, 0) + INTERVAL 1 MONTH) AS BIGINT) AS outside_month,
       CAST(sum(n) FILTER (WHERE dropoff_datetime < pickup_datetime) AS BIGINT) AS drop_before_pickup,
       CAST(sum(n) FILTER (WHERE dropoff_datetime IS NULL) AS BIGINT) AS null_dropoff
FROM (SELECT *, count(*) AS n FROM fhvhv_trips
      WHERE regexp_full_match(source_file, 'fhvhv_tripdata_[0-9]{4}-(0[1-9]|1[0-2])[.]parquet')
      GROUP BY ALL)
GROUP BY source_file
UNION ALL
SELECT 'green' AS service, source_file,
       CAST(substr(source_file, 16, 4) AS INTEGER) AS year,
       CAST(substr(source_file, 21, 2) AS INTEGER) AS month,
       CAST(sum(n) AS BIGINT) AS rows,
       CAST(sum(n) FILTER (WHERE PULocationID IS NULL) AS BIGINT) AS null_pu,
       CAST(sum(n) FILTER (WHERE DOLocationID IS NULL) AS BIGINT) AS null_do,
       CAST(sum(n - 1) AS BIGINT) AS repeats,
       CAST(sum(n) FILTER (WHERE lpep_pickup_datetime < make_timestamp(CAST(substr(source_file, 16, 4) AS BIGINT), CAST(substr(source_file, 21, 2) AS BIGINT), 1, 0, 0, 0)
                        OR lpep_pickup_datetime >= make_timestamp(CAST(substr(source_file, 16, 4) AS BIGINT), CAST(substr(source_file, 21, 2) AS BIGINT), 1, 0, 0, 0) + INTERVAL 1 MONTH) AS BIGINT) AS outside_month,
       CAST(sum(n) FILTER (WHERE lpep_dropoff_datetime < lpep_pickup_datetime) AS BIGINT) AS drop_before_pickup,
       CAST(sum(n) FILTER (WHERE lpep_dropoff_datetime IS NULL) AS BIGINT) AS null_dropoff
FROM (SELECT *, count(*) AS n FROM green_trips
      WHERE regexp_full_match(source_file, 'green_tripdata_[0-9]{4}-(0[1-9]|1[0-2])[.]parquet')
      GROUP BY ALL)
GROUP BY source_file
UNION ALL
SELECT 'yellow' AS service, source_file,
       CAST(substr(source_file, 17, 4) AS INTEGER) AS year,
       CAST(substr(source_file, 22, 2) AS INTEGER) AS month,
       CAST(sum(n) AS BIGINT) AS rows,
       CAST(sum(n) FILTER (WHERE PULocationID IS NULL) AS BIGINT) AS null_pu,
       CAST(sum(n) FILTER (WHERE DOLocationID IS NULL) AS BIGINT) AS null_do,
       CAST(sum(n - 1) AS BIGINT) AS repeats,
       CAST(sum(n) FILTER (WHERE tpep_pickup_datetime < make_timestamp(CAST(substr(source_file, 17, 4) AS BIGINT), CAST(substr(source_file, 22, 2) AS BIGINT), 1, 0, 0, 0)
                        OR tpep_pickup_datetime >= make_timestamp(CAST(substr(source_file, 17, 4) AS BIGINT), CAST(substr(source_file, 22, 2) AS BIGINT), 1, 0, 0, 0) + INTERVAL 1 MONTH) AS BIGINT) AS outside_month,
       CAST(sum(n) FILTER (WHERE tpep_dropoff_datetime < tpep_pickup_datetime) AS BIGINT) AS drop_before_pickup,
       CAST(sum(n) FILTER (WHERE tpep_dropoff_datetime IS NULL) AS BIGINT) AS null_dropoff
FROM (SELECT *, count(*) AS n FROM yellow_trips
      WHERE regexp_full_match(source_file, 'yellow_tripdata_[0-9]{4}-(0[1-9]|1[0-2])[.]parquet')
      GROUP BY ALL)
GROUP BY source_file
)
