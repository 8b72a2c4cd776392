-- Least-squares line of total pickups on population over linked rows with a population.
WITH l AS ({{link_district_indicators}}),
x AS (SELECT CAST(data AS DOUBLE) AS x,
             CAST(fhv_trips + fhvhv_trips + green_trips + yellow_trips AS DOUBLE) AS y
      FROM l WHERE data IS NOT NULL)
SELECT CAST(count(*) AS BIGINT) AS n,
       CASE WHEN count(*) >= 2 AND var_pop(x) > 0 THEN regr_slope(y, x) END AS slope,
       CASE WHEN count(*) >= 2 AND var_pop(x) > 0 THEN regr_intercept(y, x) END AS intercept,
       CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN power(corr(x, y), 2) END AS r2
FROM x
