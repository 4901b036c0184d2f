, zone_names AS (
    SELECT location_id, coalesce(trim(borough), 'Unknown') AS borough, trim(zone) AS zone,
           trim(service_zone) AS service_zone
    FROM taxi_zones
),
flagged AS (
    SELECT v.*, (coalesce(v.airport_fee > 0, false)
                 OR lower(pz.service_zone) = 'airport' AND pz.service_zone IS NOT NULL
                 OR lower(dz.service_zone) = 'airport' AND dz.service_zone IS NOT NULL) AS is_airport
    FROM valid v
    LEFT JOIN zone_names pz ON pz.location_id = v.pu_location_id
    LEFT JOIN zone_names dz ON dz.location_id = v.do_location_id
)
SELECT taxi_type, pickup_month, CAST(trips AS BIGINT) AS trips, CAST(sign(st) * ((2 * abs(st) + (trips)) // (2 * (trips))) / 100.0 AS DOUBLE) AS avg_total_amount,
       CASE WHEN nd > 0 THEN CAST(sign(sd) * ((2 * abs(sd) + (nd)) // (2 * (nd))) / 100.0 AS DOUBLE) END AS avg_distance,
       CAST((2 * trips * 10000 + n_all) // (2 * n_all) / 10000.0 AS DOUBLE) AS share
FROM (SELECT taxi_type, pickup_month, count(*) AS n_all, count(*) FILTER (WHERE is_airport) AS trips,
             sum(CAST(round(total_amount * 100) AS HUGEINT)) FILTER (WHERE is_airport) AS st,
             sum(CAST(round(trip_distance * 100) AS HUGEINT)) FILTER (WHERE is_airport) AS sd,
             count(trip_distance) FILTER (WHERE is_airport) AS nd
      FROM flagged GROUP BY 1, 2)
WHERE trips > 0
