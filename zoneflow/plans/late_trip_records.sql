-- Conformed trips whose pickup lies outside their delivery month, with direction and whole hours off.
WITH trips AS ({{conformed_trips}}),
b AS (SELECT *, make_timestamp(year, month, 1, 0, 0, 0) AS m0,
             make_timestamp(year, month, 1, 0, 0, 0) + INTERVAL 1 MONTH AS m1 FROM trips)
SELECT service, source_file, year, month, pu_id, do_id, pickup_ts,
       CASE WHEN pickup_ts < m0 THEN 'early' ELSE 'late' END AS direction,
       CAST(CASE WHEN pickup_ts < m0 THEN floor(epoch(m0 - pickup_ts) / 3600)
                 ELSE floor(epoch(pickup_ts - m1) / 3600) END AS BIGINT) AS hours_off
FROM b WHERE pickup_ts < m0 OR pickup_ts >= m1
