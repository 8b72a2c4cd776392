-- Per indicator, correlation of its same-year value with linked zones' total pickups.
WITH m AS ({{pickup_service_matrix}}),
c AS ({{zone_district_crosswalk}}),
i AS ({{clean_district_indicators}}),
j AS (SELECT i.indicator, i.data,
             CAST(m.fhv_trips + m.fhvhv_trips + m.green_trips + m.yellow_trips AS DOUBLE) AS total
      FROM m JOIN c ON c.zone = lower(regexp_replace(m.zone, '^\s+|\s+$', '', 'g'))
      JOIN i ON i.location = c.district AND i.time_frame = m.year
      WHERE i.data IS NOT NULL),
s AS (SELECT indicator, count(*) AS n, corr(data, total) AS r FROM j GROUP BY indicator)
SELECT n.indicator, CAST(coalesce(s.n, 0) AS BIGINT) AS n, s.r
FROM (SELECT DISTINCT indicator FROM i) n LEFT JOIN s USING (indicator)
