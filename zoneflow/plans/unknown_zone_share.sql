-- Share of trips per service and year with an unknown pickup or drop-off zone (null, 264, 265).
WITH trips AS ({{conformed_trips}}),
c AS (SELECT service, year, count(*) AS trips,
             count(*) FILTER (WHERE pu_id IS NULL OR pu_id IN (264, 265)) AS unknown_pu,
             count(*) FILTER (WHERE do_id IS NULL OR do_id IN (264, 265)) AS unknown_do
      FROM trips GROUP BY ALL)
SELECT service, year, CAST(trips AS BIGINT) AS trips, CAST(unknown_pu AS BIGINT) AS unknown_pu,
       CAST(unknown_do AS BIGINT) AS unknown_do, unknown_pu / trips AS share_pu, unknown_do / trips AS share_do
FROM c
