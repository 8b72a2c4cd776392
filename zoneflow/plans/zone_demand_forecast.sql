-- Next month's pickups per zone and service: a least-squares line through the
-- last 12 delivered months (months without pickups count as 0, from the zone's
-- first month on), times the seasonal index of the same month a year before.
WITH trips AS ({{conformed_trips}}),
m AS (SELECT pu_id AS location_id, service, year * 12 + month - 1 AS m, count(*) AS pickups
      FROM trips WHERE pu_id IS NOT NULL GROUP BY ALL),
l AS (SELECT service, max(m) AS last_m FROM m GROUP BY service),
f AS (SELECT location_id, service, min(m) AS first_m FROM m GROUP BY ALL),
g AS (SELECT f.location_id, f.service, l.last_m,
             unnest(generate_series(greatest(f.first_m, l.last_m - 11), l.last_m)) AS t
      FROM f JOIN l USING (service)),
s AS (SELECT g.location_id, g.service, g.last_m, g.t, CAST(g.t AS DOUBLE) AS x,
             CAST(coalesce(m.pickups, 0) AS DOUBLE) AS y
      FROM g LEFT JOIN m ON m.location_id = g.location_id AND m.service = g.service AND m.m = g.t),
a AS (SELECT location_id, service, last_m, CAST(count(*) AS DOUBLE) AS n, sum(x) AS sx, sum(y) AS sy,
             sum(x * x) AS sxx, sum(x * y) AS sxy,
             coalesce(max(CASE WHEN t = last_m THEN y END), 0) AS last_y,
             coalesce(max(CASE WHEN t = last_m - 11 THEN y END), 0) AS season_y
      FROM s GROUP BY ALL),
b AS (SELECT *, CASE WHEN sxx - sx * sx / n > 0 THEN (sxy - sx * sy / n) / (sxx - sx * sx / n) END AS slope,
             sy / n AS mean, last_m + 1 AS target FROM a)
SELECT location_id, service, CAST(floor(target / 12) AS INTEGER) AS year,
       CAST(target % 12 + 1 AS INTEGER) AS month, CAST(n AS INTEGER) AS history_months,
       CAST(last_y AS BIGINT) AS last_pickups, slope AS trend_per_month,
       greatest(0.0, coalesce(mean + slope * (target - sx / n), mean)
                     * CASE WHEN n >= 12 AND mean > 0 THEN season_y / mean ELSE 1.0 END) AS forecast_pickups
FROM b
