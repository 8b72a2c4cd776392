-- Pearson correlation of population and the four pickup counts over complete linked rows.
WITH l AS ({{link_district_indicators}}),
c AS (SELECT row_number() OVER () AS rid, CAST(data AS DOUBLE) AS population,
             CAST(fhv_trips AS DOUBLE) AS fhv_trips, CAST(fhvhv_trips AS DOUBLE) AS fhvhv_trips,
             CAST(green_trips AS DOUBLE) AS green_trips, CAST(yellow_trips AS DOUBLE) AS yellow_trips
      FROM l WHERE data IS NOT NULL AND fhv_trips IS NOT NULL AND fhvhv_trips IS NOT NULL
        AND green_trips IS NOT NULL AND yellow_trips IS NOT NULL),
v AS (UNPIVOT c ON population, fhv_trips, fhvhv_trips, green_trips, yellow_trips INTO NAME var VALUE val),
names AS (SELECT * FROM (VALUES ('population'), ('fhv_trips'), ('fhvhv_trips'), ('green_trips'), ('yellow_trips')) t(var)),
r AS (SELECT a.var AS col_a, b.var AS col_b, corr(a.val, b.val) AS r
      FROM v a JOIN v b ON a.rid = b.rid GROUP BY ALL)
SELECT na.var AS col_a, nb.var AS col_b, r.r FROM names na CROSS JOIN names nb
LEFT JOIN r ON r.col_a = na.var AND r.col_b = nb.var
