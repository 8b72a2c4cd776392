-- Pickups per zone and year, one column per service with zeros, names when known.
WITH trips AS ({{conformed_trips}}),
recent AS (SELECT * FROM trips WHERE year BETWEEN 2019 AND 2024 AND pu_id IS NOT NULL)
SELECT year, pu_id AS location_id, any_value(z.Borough) AS borough, any_value(z.Zone) AS zone,
       CAST(count(*) FILTER (WHERE service = 'fhv') AS BIGINT) AS fhv_trips,
       CAST(count(*) FILTER (WHERE service = 'fhvhv') AS BIGINT) AS fhvhv_trips,
       CAST(count(*) FILTER (WHERE service = 'green') AS BIGINT) AS green_trips,
       CAST(count(*) FILTER (WHERE service = 'yellow') AS BIGINT) AS yellow_trips
FROM recent LEFT JOIN zone_lookup z ON z.LocationID = pu_id
GROUP BY year, pu_id
