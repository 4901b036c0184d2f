SELECT taxi_type, pickup_month, CAST(n AS BIGINT) AS trips,
       CAST(sign(fare * 10000) * ((2 * abs(fare * 10000) + (dist)) // (2 * (dist))) / 10000.0 AS DOUBLE) AS fare_per_mile
FROM (SELECT taxi_type, pickup_month, count(*) AS n, sum(CAST(round(fare_amount * 100) AS HUGEINT)) AS fare, sum(CAST(round(trip_distance * 100) AS HUGEINT)) AS dist
      FROM valid WHERE trip_distance > 0 AND fare_amount > 0 GROUP BY 1, 2)
