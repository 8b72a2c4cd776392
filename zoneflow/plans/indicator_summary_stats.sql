-- Count, mean, std, min, quartiles and max of each indicator per year.
WITH i AS ({{clean_district_indicators}})
SELECT indicator, time_frame, CAST(count(*) AS BIGINT) AS count, avg(data) AS mean,
       stddev_samp(data) AS std, min(data) AS min,
       quantile_cont(data, 0.25) AS p25, quantile_cont(data, 0.5) AS p50,
       quantile_cont(data, 0.75) AS p75, max(data) AS max
FROM i WHERE data IS NOT NULL GROUP BY indicator, time_frame
