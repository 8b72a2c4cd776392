-- Yearly trips per series plus a grand total per series (year null).
WITH trips AS ({{conformed_trips}}),
y AS (SELECT CASE WHEN service IN ('fhv', 'fhvhv') THEN 'fhv+fhvhv' ELSE 'yellow' END AS series,
             year, count(*) AS trips
      FROM trips WHERE service IN ('fhv', 'fhvhv', 'yellow') GROUP BY ALL)
SELECT series, year, CAST(trips AS BIGINT) AS trips FROM y
UNION ALL
SELECT series, NULL, CAST(sum(trips) AS BIGINT) FROM y GROUP BY series
