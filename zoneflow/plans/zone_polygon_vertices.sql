-- One row per stored polygon vertex, with 0-based part, ring and position numbers.
WITH p AS (SELECT OBJECTID, LocationID, unnest(geometry) AS rings,
                  generate_subscripts(geometry, 1) - 1 AS part FROM zone_shapes),
r AS (SELECT OBJECTID, LocationID, part, unnest(rings) AS pts, generate_subscripts(rings, 1) - 1 AS ring FROM p),
v AS (SELECT OBJECTID, LocationID, part, ring, unnest(pts) AS pt, generate_subscripts(pts, 1) - 1 AS seq FROM r)
SELECT CAST(OBJECTID AS BIGINT) AS feature_id, CAST(LocationID AS BIGINT) AS location_id,
       CAST(part AS INTEGER) AS part, CAST(ring AS INTEGER) AS ring, CAST(seq AS INTEGER) AS seq,
       pt.x AS x, pt.y AS y
FROM v
