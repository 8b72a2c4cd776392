-- The 10 busiest pickup zones per year and service.
WITH trips AS ({{conformed_trips}}),
c AS (SELECT year, service, pu_id AS location_id, count(*) AS pickups FROM trips
      WHERE pu_id IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY year, service ORDER BY pickups DESC, location_id) AS rank FROM c)
SELECT year, service, CAST(rank AS INTEGER) AS rank, location_id, CAST(pickups AS BIGINT) AS pickups
FROM r WHERE rank <= 10
