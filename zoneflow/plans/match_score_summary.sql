-- Summary of the match scores over the linked rows.
WITH l AS ({{link_district_indicators}})
SELECT CAST(count(match_score) AS BIGINT) AS count, avg(match_score) AS mean,
       stddev_samp(match_score) AS std, CAST(min(match_score) AS DOUBLE) AS min,
       quantile_cont(match_score, 0.25) AS p25, quantile_cont(match_score, 0.5) AS p50,
       quantile_cont(match_score, 0.75) AS p75, CAST(max(match_score) AS DOUBLE) AS max
FROM l
