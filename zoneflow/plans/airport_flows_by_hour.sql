-- Trips to and from each airport per year and hour of pickup.
WITH trips AS ({{conformed_trips}}),
hubs AS (SELECT unnest([1, 132, 138]) AS hub_id)
SELECT hub_id, year, CAST(hour(pickup_ts) AS INTEGER) AS hour,
       CAST(count(*) FILTER (WHERE do_id = hub_id) AS BIGINT) AS to_hub,
       CAST(count(*) FILTER (WHERE pu_id = hub_id) AS BIGINT) AS from_hub
FROM trips JOIN hubs ON trips.pu_id = hubs.hub_id OR trips.do_id = hubs.hub_id
GROUP BY ALL
