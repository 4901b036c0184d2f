, zone_names AS (
    SELECT location_id, coalesce(trim(borough), 'Unknown') AS borough, trim(zone) AS zone,
           trim(service_zone) AS service_zone
    FROM taxi_zones
)
SELECT borough, location_id, CAST(trips AS BIGINT) AS trips,
       CAST(rank() OVER (PARTITION BY borough ORDER BY trips DESC) AS INTEGER) AS rank
FROM (SELECT coalesce(z.borough, 'Unknown') AS borough, v.pu_location_id AS location_id, count(*) AS trips
      FROM valid v LEFT JOIN zone_names z ON z.location_id = v.pu_location_id GROUP BY 1, 2)
