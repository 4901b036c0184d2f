SELECT r.taxi_type, r.role, r.location_id,
       CASE WHEN r.location_id IN (264, 265) THEN 'unknown' ELSE 'not_in_lookup' END AS reason,
       CAST(count(*) AS BIGINT) AS trips
FROM (SELECT taxi_type, 'pickup' AS role, pu_location_id AS location_id FROM valid
      UNION ALL SELECT taxi_type, 'dropoff', do_location_id FROM valid) r
WHERE r.location_id IN (264, 265) OR r.location_id NOT IN (SELECT location_id FROM taxi_zones WHERE location_id IS NOT NULL)
GROUP BY 1, 2, 3, 4
