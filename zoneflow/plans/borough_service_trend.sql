-- Yearly pickups per pickup borough and series with a four-row trailing mean.
WITH trips AS ({{conformed_trips}}),
y AS (SELECT z.Borough AS borough,
             CASE WHEN service IN ('fhv', 'fhvhv') THEN 'fhv+fhvhv' ELSE 'yellow' END AS series,
             year, count(*) AS trips
      FROM trips LEFT JOIN zone_lookup z ON z.LocationID = pu_id
      WHERE service IN ('fhv', 'fhvhv', 'yellow') GROUP BY ALL)
SELECT borough, series, year, CAST(trips AS BIGINT) AS trips,
       CASE WHEN count(*) OVER w = 4 THEN avg(trips) OVER w END AS trend
FROM y WINDOW w AS (PARTITION BY borough, series ORDER BY year ROWS BETWEEN 3 PRECEDING AND CURRENT ROW)
