-- Pickup-matrix rows with the same-year population of their best-matching district.
WITH m AS ({{pickup_service_matrix}}),
c AS ({{zone_district_crosswalk}}),
p AS (SELECT * FROM ({{clean_district_indicators}}) WHERE indicator = 'Total Population')
SELECT m.year, m.location_id, m.borough, c.zone, m.fhv_trips, m.fhvhv_trips, m.green_trips, m.yellow_trips,
       c.district, p.data, c.match_score
FROM m
JOIN c ON c.zone = lower(regexp_replace(m.zone, '^\s+|\s+$', '', 'g'))
JOIN p ON p.location = c.district AND p.time_frame = m.year
