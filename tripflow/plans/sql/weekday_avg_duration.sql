SELECT day_name, day_number,
       CAST(sign(s) * ((2 * abs(s) + 60 * n) // (120 * n)) AS DOUBLE) AS avg_minutes
FROM (SELECT dayname(pickup_datetime) AS day_name, CAST(dayofweek(pickup_datetime) + 1 AS INTEGER) AS day_number,
             sum(CAST(date_diff('second', pickup_datetime, dropoff_datetime) AS HUGEINT)) AS s, count(*) AS n
      FROM gold
      WHERE pickup_month = 5 AND pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL
        AND dropoff_datetime > pickup_datetime
      GROUP BY 1, 2)
ORDER BY day_number
