-- Every vertex through the inverse Lambert conformal conic projection (GRS 80;
-- parallels 40d40m and 41d02m N; origin 40d10m N, 74d W; false easting 984250 ft).
WITH k0 AS (SELECT 6378137.0 AS a, 1 / 298.257222101 AS f, radians(40 + 40 / 60) AS p1,
                   radians(41 + 2 / 60) AS p2, radians(40 + 10 / 60) AS p0, radians(-74.0) AS l0,
                   984250.0 AS fe, 0.0 AS fn, 0.3048006096012192 AS u),
k1 AS (SELECT *, sqrt(2 * f - f * f) AS e FROM k0),
k2 AS (SELECT *, cos(p1) / sqrt(1 - pow(e * sin(p1), 2)) AS m1, cos(p2) / sqrt(1 - pow(e * sin(p2), 2)) AS m2,
              tan(pi() / 4 - p1 / 2) / pow((1 - e * sin(p1)) / (1 + e * sin(p1)), e / 2) AS t1,
              tan(pi() / 4 - p2 / 2) / pow((1 - e * sin(p2)) / (1 + e * sin(p2)), e / 2) AS t2,
              tan(pi() / 4 - p0 / 2) / pow((1 - e * sin(p0)) / (1 + e * sin(p0)), e / 2) AS t0 FROM k1),
k3 AS (SELECT *, ln(m1 / m2) / ln(t1 / t2) AS n FROM k2),
k AS (SELECT *, m1 / (n * pow(t1, n)) AS bigf, a * (m1 / (n * pow(t1, n))) * pow(t0, n) AS rho0 FROM k3),
v AS ({{zone_polygon_vertices}}),
s AS (SELECT v.*, (x - fe) * u AS bx, rho0 - (y - fn) * u AS byy FROM v, k),
t AS (SELECT s.*, degrees(atan2(bx, byy) / n + l0) AS lon,
             pow(sqrt(bx * bx + byy * byy) / (a * bigf), 1 / n) AS tt FROM s, k),
i0 AS (SELECT t.*, pi() / 2 - 2 * atan(tt) AS phi FROM t),
i1 AS (SELECT i0.* REPLACE (pi() / 2 - 2 * atan(tt * pow((1 - e * sin(phi)) / (1 + e * sin(phi)), e / 2)) AS phi) FROM i0, k),
i2 AS (SELECT i1.* REPLACE (pi() / 2 - 2 * atan(tt * pow((1 - e * sin(phi)) / (1 + e * sin(phi)), e / 2)) AS phi) FROM i1, k),
i3 AS (SELECT i2.* REPLACE (pi() / 2 - 2 * atan(tt * pow((1 - e * sin(phi)) / (1 + e * sin(phi)), e / 2)) AS phi) FROM i2, k),
i4 AS (SELECT i3.* REPLACE (pi() / 2 - 2 * atan(tt * pow((1 - e * sin(phi)) / (1 + e * sin(phi)), e / 2)) AS phi) FROM i3, k),
i5 AS (SELECT i4.* REPLACE (pi() / 2 - 2 * atan(tt * pow((1 - e * sin(phi)) / (1 + e * sin(phi)), e / 2)) AS phi) FROM i4, k)
SELECT feature_id, part, ring, seq, lon AS longitude, degrees(phi) AS latitude FROM i5
