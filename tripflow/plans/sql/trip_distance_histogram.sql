SELECT taxi_type,
       CAST(CASE WHEN trip_distance >= 50 THEN 50 WHEN trip_distance >= 0 THEN floor(trip_distance) END AS INTEGER) AS bucket,
       CAST(count(*) AS BIGINT) AS trips
FROM valid GROUP BY 1, 2
