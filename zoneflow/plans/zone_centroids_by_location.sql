-- One centroid per zone id over all its features together (degrees plane).
WITH p AS ({{reproject_zone_vertices}}),
v AS (SELECT p.feature_id, CAST(z.LocationID AS BIGINT) AS location_id, part, ring, seq,
             longitude AS x, latitude AS y
      FROM p JOIN zone_shapes z ON z.OBJECTID = p.feature_id),
m AS ({{polygon_moments}}),
g AS (SELECT location_id, CAST(count(*) AS INTEGER) AS features, sum(area) AS area,
             sum(mx + area * ox) AS mx, sum(my + area * oy) AS my,
             sum(sx + nv * ox) AS sx, sum(sy + nv * oy) AS sy, sum(nv) AS nv,
             min(minx + ox) AS minx, max(maxx + ox) AS maxx, min(miny + oy) AS miny, max(maxy + oy) AS maxy
      FROM m GROUP BY location_id),
f AS (WITH v AS (SELECT p.feature_id, CAST(z.LocationID AS BIGINT) AS location_id, part, ring, seq, x, y
                 FROM ({{zone_polygon_vertices}}) p JOIN zone_shapes z ON z.OBJECTID = p.feature_id), m AS ({{polygon_moments}})
      SELECT location_id, sum(area) > 1e-9 * pow(greatest(max(maxx + ox) - min(minx + ox), max(maxy + oy) - min(miny + oy)), 2) AS solid
      FROM m GROUP BY location_id)
SELECT location_id, features,
       CASE WHEN solid THEN mx / area ELSE sx / nv END AS longitude,
       CASE WHEN solid THEN my / area ELSE sy / nv END AS latitude
FROM g JOIN f USING (location_id)
