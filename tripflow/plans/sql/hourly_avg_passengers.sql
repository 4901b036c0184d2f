SELECT pickup_hour, CAST(sign(s) * ((2 * abs(s) + (n)) // (2 * (n))) / 100.0 AS DOUBLE) AS avg_passengers
FROM (SELECT CAST(hour(pickup_datetime) AS INTEGER) AS pickup_hour,
             sum(CAST(round(coalesce(passenger_count, 0) * 100) AS HUGEINT)) AS s, count(*) AS n
      FROM gold WHERE pickup_month = 5 GROUP BY 1)
ORDER BY avg_passengers DESC, pickup_hour
