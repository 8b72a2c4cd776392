-- Pickups per zone, service and year with the change from the calendar year before.
WITH trips AS ({{conformed_trips}}),
c AS (SELECT pu_id AS location_id, service, year, count(*) AS pickups FROM trips
      WHERE pu_id IS NOT NULL GROUP BY ALL)
SELECT c.location_id, c.service, c.year, CAST(c.pickups AS BIGINT) AS pickups,
       CAST(p.pickups AS BIGINT) AS prev_pickups,
       CAST(c.pickups - p.pickups AS BIGINT) AS change,
       (c.pickups - p.pickups) / p.pickups AS pct_change
FROM c LEFT JOIN c p ON p.location_id = c.location_id AND p.service = c.service AND p.year = c.year - 1
