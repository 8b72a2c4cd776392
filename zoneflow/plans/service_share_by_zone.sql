-- Each service's share of a zone's pickups per year.
WITH trips AS ({{conformed_trips}}),
c AS (SELECT year, pu_id AS location_id, service, count(*) AS trips FROM trips
      WHERE pu_id IS NOT NULL GROUP BY ALL)
SELECT year, location_id, service, CAST(trips AS BIGINT) AS trips,
       CAST(sum(trips) OVER (PARTITION BY year, location_id) AS BIGINT) AS zone_trips,
       trips / sum(trips) OVER (PARTITION BY year, location_id) AS share
FROM c
