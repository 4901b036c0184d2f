, zone_names AS (
    SELECT location_id, coalesce(trim(borough), 'Unknown') AS borough, trim(zone) AS zone,
           trim(service_zone) AS service_zone
    FROM taxi_zones
)
SELECT r.pickup_year, r.pickup_month, CAST(r.rank AS INTEGER) AS rank, r.location_id,
       coalesce(z.borough, 'Unknown') AS borough, z.zone, CAST(r.trips AS BIGINT) AS trips
FROM (SELECT pickup_year, pickup_month, pu_location_id AS location_id, count(*) AS trips,
             row_number() OVER (PARTITION BY pickup_year, pickup_month ORDER BY count(*) DESC, pu_location_id) AS rank
      FROM valid GROUP BY 1, 2, 3) r
LEFT JOIN zone_names z ON z.location_id = r.location_id
WHERE r.rank <= 10
