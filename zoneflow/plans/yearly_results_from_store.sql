-- Rows and trips by year of each yearly result.
SELECT 'zone_activity' AS result, year, count(*) AS rows, CAST(sum(pickups) AS BIGINT) AS trips FROM ({{zone_activity}}) GROUP BY year
UNION ALL
SELECT 'pickup_service_matrix' AS result, year, count(*) AS rows, CAST(sum(fhv_trips + fhvhv_trips + green_trips + yellow_trips) AS BIGINT) AS trips FROM ({{pickup_service_matrix}}) GROUP BY year
UNION ALL
SELECT 'dropoff_service_matrix' AS result, year, count(*) AS rows, CAST(sum(fhv_trips + fhvhv_trips + green_trips + yellow_trips) AS BIGINT) AS trips FROM ({{dropoff_service_matrix}}) GROUP BY year
UNION ALL
SELECT 'flows_to_airports' AS result, year, count(*) AS rows, CAST(sum(trips) AS BIGINT) AS trips FROM ({{flows_to_airports}}) GROUP BY year
UNION ALL
SELECT 'flows_from_airports' AS result, year, count(*) AS rows, CAST(sum(trips) AS BIGINT) AS trips FROM ({{flows_from_airports}}) GROUP BY year
UNION ALL
SELECT 'morning_commute_flows' AS result, year, count(*) AS rows, CAST(sum(trips) AS BIGINT) AS trips FROM ({{morning_commute_flows}}) GROUP BY year
