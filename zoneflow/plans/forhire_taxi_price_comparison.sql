-- Mean yellow price per year, and the mean of the for-hire means looked up for each yellow trip.
WITH h AS (SELECT CAST(substr(source_file, 16, 4) AS INTEGER) AS year, PULocationID AS pu, DOLocationID AS do_, base_passenger_fare AS price
           FROM fhvhv_trips WHERE regexp_full_match(source_file, 'fhvhv_tripdata_[0-9]{4}-(0[1-9]|1[0-2])[.]parquet')),
y AS (SELECT CAST(substr(source_file, 17, 4) AS INTEGER) AS year, PULocationID AS pu, DOLocationID AS do_, fare_amount AS price
      FROM yellow_trips WHERE regexp_full_match(source_file, 'yellow_tripdata_[0-9]{4}-(0[1-9]|1[0-2])[.]parquet')),
m AS (SELECT year, pu, do_, avg(price) AS mean, count(*) AS n FROM h WHERE price > 0 AND NOT isnan(price) GROUP BY ALL),
t AS (SELECT y.*, m.mean, m.n FROM y JOIN m USING (year, pu, do_)
      WHERE y.price > 0 AND NOT isnan(y.price) AND pu NOT IN (264, 265) AND do_ NOT IN (264, 265))
SELECT t.year, count(DISTINCT (pu, do_)) AS pairs,
       (SELECT CAST(sum(n) AS BIGINT) FROM (SELECT DISTINCT year, pu, do_, n FROM t) d WHERE d.year = t.year) AS forhire_trips,
       count(*) AS yellow_trips, avg(price) AS yellow_price, avg(mean) AS forhire_price, avg(mean) / avg(price) AS price_ratio
FROM t GROUP BY t.year
