-- Per feature: area and first moments of its rings (shells positive, holes
-- negative, whatever the winding; open rings closed), in coordinates relative
-- to the feature's first vertex, plus the mean and extent of its distinct
-- vertices. Input: a vertex table v(feature_id, location_id, part, ring, seq, x, y).
WITH o AS (SELECT feature_id, arg_min(x, part * 1e12 + ring * 1e6 + seq) AS ox,
                  arg_min(y, part * 1e12 + ring * 1e6 + seq) AS oy FROM v GROUP BY feature_id),
l AS (SELECT v.feature_id, v.location_id, part, ring, seq, x - ox AS x, y - oy AS y FROM v JOIN o USING (feature_id)),
n AS (SELECT *, coalesce(lead(x) OVER w, first_value(x) OVER w) AS xn,
             coalesce(lead(y) OVER w, first_value(y) OVER w) AS yn,
             count(*) OVER (PARTITION BY feature_id, part, ring) AS cnt,
             first_value(x) OVER w AS x0, first_value(y) OVER w AS y0,
             max(seq) OVER (PARTITION BY feature_id, part, ring) AS last_seq
      FROM l WINDOW w AS (PARTITION BY feature_id, part, ring ORDER BY seq
                          ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)),
r AS (SELECT feature_id, location_id, part, ring,
             sum(x * yn - xn * y) AS a2, sum((x + xn) * (x * yn - xn * y)) AS cx,
             sum((y + yn) * (x * yn - xn * y)) AS cy,
             sum(x) FILTER (WHERE NOT (seq = last_seq AND cnt > 1 AND x = x0 AND y = y0)) AS sx,
             sum(y) FILTER (WHERE NOT (seq = last_seq AND cnt > 1 AND x = x0 AND y = y0)) AS sy,
             count(*) FILTER (WHERE NOT (seq = last_seq AND cnt > 1 AND x = x0 AND y = y0)) AS nv,
             min(x) AS minx, max(x) AS maxx, min(y) AS miny, max(y) AS maxy
      FROM n GROUP BY ALL),
s AS (SELECT feature_id, location_id,
             CASE WHEN ring = 0 THEN 1 ELSE -1 END AS role,
             CASE WHEN a2 < 0 THEN -1 ELSE 1 END AS orient, * EXCLUDE (feature_id, location_id) FROM r)
SELECT feature_id, any_value(location_id) AS location_id, any_value(ox) AS ox, any_value(oy) AS oy,
       sum(role * abs(a2) / 2) AS area, sum(role * orient * cx / 6) AS mx, sum(role * orient * cy / 6) AS my,
       sum(sx) AS sx, sum(sy) AS sy, sum(nv) AS nv,
       min(minx) AS minx, max(maxx) AS maxx, min(miny) AS miny, max(maxy) AS maxy
FROM s JOIN o USING (feature_id) GROUP BY feature_id
