SELECT pickup_hour, CAST(n AS BIGINT) AS trips, CAST(sign(dist * 36 * 100) * ((2 * abs(dist * 36 * 100) + (secs)) // (2 * (secs))) / 100.0 AS DOUBLE) AS avg_mph
FROM (SELECT CAST(hour(pickup_datetime) AS INTEGER) AS pickup_hour, count(*) AS n,
             sum(CAST(round(trip_distance * 100) AS HUGEINT)) AS dist,
             sum(CAST(date_diff('second', pickup_datetime, dropoff_datetime) AS HUGEINT)) AS secs
      FROM valid WHERE trip_distance > 0 AND dropoff_datetime > pickup_datetime GROUP BY 1)
