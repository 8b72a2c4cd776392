-- The 20 busiest origin-destination pairs per year over all services.
WITH trips AS ({{conformed_trips}}),
p AS (SELECT year, pu_id, do_id, count(*) AS trips FROM trips
      WHERE pu_id IS NOT NULL AND do_id IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY year ORDER BY trips DESC, pu_id, do_id) AS rank FROM p)
SELECT year, CAST(rank AS INTEGER) AS rank, pu_id, do_id, CAST(trips AS BIGINT) AS trips FROM r WHERE rank <= 20
