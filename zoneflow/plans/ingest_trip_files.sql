-- Conformed trips of every accepted delivery, repeated rows kept.
SELECT service, year, month, pu_id, do_id, pickup_ts, source_file FROM ({{conformed_trips}})
