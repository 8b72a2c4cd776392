-- District statistics cleaned: names stripped and lower-cased, integer years
-- and codes, decimal commas read; all-empty rows dropped; distinct rows.
WITH s AS (
  SELECT Indicator,
         regexp_replace(Location, '^\s+|\s+$', '', 'g') AS loc,
         regexp_replace(TimeFrame, '^\s+|\s+$', '', 'g') AS tf,
         DataFormat,
         regexp_replace(DataFormat, '^\s+|\s+$', '', 'g') AS fmt,
         regexp_replace(Data, '^\s+|\s+$', '', 'g') AS d,
         regexp_replace(Fips, '^\s+|\s+$', '', 'g') AS f
  FROM district_indicators)
SELECT DISTINCT Indicator AS indicator, lower(loc) AS location,
       CASE WHEN regexp_full_match(tf, '[+-]?[0-9]+') THEN TRY_CAST(tf AS INTEGER) END AS time_frame,
       DataFormat AS data_format,
       CASE WHEN regexp_full_match(d, '[+-]?([0-9]+([.,][0-9]*)?|[.,][0-9]+)([eE][+-]?[0-9]+)?')
            THEN TRY_CAST(replace(d, ',', '.') AS DOUBLE) END AS data,
       CASE WHEN regexp_full_match(f, '[+-]?[0-9]+') THEN TRY_CAST(f AS INTEGER) END AS fips
FROM s
WHERE NOT (coalesce(loc, '') = '' AND coalesce(tf, '') = '' AND coalesce(fmt, '') = ''
           AND coalesce(d, '') = '' AND coalesce(f, '') = '')
