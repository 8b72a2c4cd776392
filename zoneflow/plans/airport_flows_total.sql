-- Trips between each airport and every zone in both directions, 2019-2024;
-- a missing zone id is a value of its own.
WITH trips AS ({{conformed_trips}}),
recent AS (SELECT * FROM trips WHERE year BETWEEN 2019 AND 2024),
t AS (SELECT do_id AS hub_id, pu_id AS location_id, count(*) AS n FROM recent
      WHERE do_id IN (1, 132, 138) GROUP BY ALL),
f AS (SELECT pu_id AS hub_id, do_id AS location_id, count(*) AS n FROM recent
      WHERE pu_id IN (1, 132, 138) GROUP BY ALL)
SELECT coalesce(t.hub_id, f.hub_id) AS hub_id,
       CASE WHEN t.hub_id IS NOT NULL THEN t.location_id ELSE f.location_id END AS location_id,
       CAST(coalesce(t.n, 0) AS BIGINT) AS to_hub,
       CAST(coalesce(f.n, 0) AS BIGINT) AS from_hub
FROM t FULL OUTER JOIN f ON t.hub_id = f.hub_id AND t.location_id IS NOT DISTINCT FROM f.location_id
