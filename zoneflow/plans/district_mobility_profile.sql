-- Pickups of each district's zones per year, its population of that year and the
-- latest other statistics not after it.
WITH z AS (SELECT CAST(l.LocationID AS BIGINT) AS location_id, c.district
           FROM zone_lookup l JOIN ({{zone_district_crosswalk}}) c ON c.zone = lower(regexp_replace(l.Zone, '^\s+|\s+$', '', 'g'))),
d AS (SELECT district, CAST(count(*) AS INTEGER) AS zones FROM z GROUP BY district),
i AS (SELECT * FROM ({{clean_district_indicators}}) WHERE data IS NOT NULL)
SELECT *, CASE WHEN population > 0 THEN 1000.0 * pickups / population END AS trips_per_1000 FROM (
SELECT d.district, CAST(y.year AS INTEGER) AS year, d.zones,
       (SELECT count(*) FROM ({{conformed_trips}}) t JOIN z ON z.location_id = t.pu_id
        WHERE z.district = d.district AND t.year = y.year) AS pickups,
       (SELECT max(data) FROM i WHERE indicator = 'Total Population' AND location = d.district AND time_frame = y.year) AS population,
       (SELECT max_by(data, (time_frame, data)) FROM i
        WHERE indicator = 'Life Expectancy' AND location = d.district AND time_frame <= y.year) AS life_expectancy,
       (SELECT max_by(data, (time_frame, data)) FROM i
        WHERE indicator = 'Residential Units' AND location = d.district AND time_frame <= y.year) AS residential_units
FROM d, range(2019, 2025) y(year))
