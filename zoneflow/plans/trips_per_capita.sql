-- Pickups of all services per thousand residents of the linked district.
WITH l AS ({{link_district_indicators}})
SELECT year, location_id, district,
       CAST(fhv_trips + fhvhv_trips + green_trips + yellow_trips AS BIGINT) AS total_trips,
       data AS population,
       CASE WHEN data > 0 THEN 1000.0 * (fhv_trips + fhvhv_trips + green_trips + yellow_trips) / data END AS trips_per_1000
FROM l
