-- Planar area of each feature in square feet and square miles, holes removed.
WITH v AS ({{zone_polygon_vertices}}),
m AS ({{polygon_moments}})
SELECT feature_id, location_id, area AS area_sqft, area / 27878400.0 AS area_sqmi
FROM m
