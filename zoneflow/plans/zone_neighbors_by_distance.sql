-- The 5 nearest other features of each feature by great-circle distance between
-- centroids (sphere of radius 6371.0088 km), by comparing every pair.
WITH c AS ({{zone_centroids}}),
d AS (SELECT a.feature_id, b.feature_id AS neighbor_id,
             2 * 6371.0088 * asin(least(1.0, sqrt(pow(sin((radians(b.latitude) - radians(a.latitude)) / 2), 2)
               + cos(radians(a.latitude)) * cos(radians(b.latitude))
               * pow(sin((radians(b.longitude) - radians(a.longitude)) / 2), 2)))) AS distance_km
      FROM c a JOIN c b ON a.feature_id <> b.feature_id),
r AS (SELECT *, row_number() OVER (PARTITION BY feature_id ORDER BY distance_km, neighbor_id) AS rank FROM d)
SELECT feature_id, CAST(rank AS INTEGER) AS rank, neighbor_id, distance_km FROM r WHERE rank <= 5
