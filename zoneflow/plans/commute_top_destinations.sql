-- The 5 most frequent morning destinations of each residential zone per year.
WITH trips AS ({{conformed_trips}}),
f AS (SELECT year, pu_id AS home_id, do_id, count(*) AS trips FROM trips
      WHERE year BETWEEN 2019 AND 2024 AND do_id IS NOT NULL
        AND pu_id IN (6, 9, 15, 16, 23, 53, 64, 73, 81, 92, 99, 118, 171, 172, 175, 192, 214, 252, 253, 254, 259)
        AND (hour(pickup_ts) BETWEEN 6 AND 8 OR (hour(pickup_ts) = 9 AND minute(pickup_ts) = 0))
      GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY year, home_id ORDER BY trips DESC, do_id) AS rank FROM f)
SELECT year, home_id, CAST(rank AS INTEGER) AS rank, do_id, CAST(trips AS BIGINT) AS trips FROM r WHERE rank <= 5
