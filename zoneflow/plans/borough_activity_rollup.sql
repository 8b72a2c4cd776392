-- Pickups per year, pickup borough and service, with borough and year subtotals.
WITH trips AS ({{conformed_trips}}),
b AS (SELECT year, z.Borough AS borough, service FROM trips LEFT JOIN zone_lookup z ON z.LocationID = pu_id)
SELECT 'service' AS level, year, borough, service, CAST(count(*) AS BIGINT) AS pickups FROM b GROUP BY ALL
UNION ALL
SELECT 'borough', year, borough, NULL, CAST(count(*) AS BIGINT) FROM b GROUP BY year, borough
UNION ALL
SELECT 'year', year, NULL, NULL, CAST(count(*) AS BIGINT) FROM b GROUP BY year
