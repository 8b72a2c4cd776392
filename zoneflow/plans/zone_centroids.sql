-- Centroid of each feature in the (longitude, latitude) plane after reprojection;
-- the mean of its distinct vertices when it has no area.
WITH p AS ({{reproject_zone_vertices}}),
v AS (SELECT p.feature_id, CAST(z.LocationID AS BIGINT) AS location_id, part, ring, seq,
             longitude AS x, latitude AS y
      FROM p JOIN zone_shapes z ON z.OBJECTID = p.feature_id),
m AS ({{polygon_moments}}),
f AS (WITH v AS ({{zone_polygon_vertices}}), m AS ({{polygon_moments}})
      SELECT feature_id, area > 1e-9 * pow(greatest(maxx - minx, maxy - miny), 2) AS solid FROM m)
SELECT feature_id, location_id,
       CASE WHEN solid THEN ox + mx / area ELSE ox + sx / nv END AS longitude,
       CASE WHEN solid THEN oy + my / area ELSE oy + sy / nv END AS latitude
FROM m JOIN f USING (feature_id)
