SELECT taxi_type, pickup_date, CAST(n AS BIGINT) AS trips, CAST(s / 100.0 AS DOUBLE) AS revenue,
       CAST(sign(s) * ((2 * abs(s) + (n)) // (2 * (n))) / 100.0 AS DOUBLE) AS avg_total_amount
FROM (SELECT taxi_type, CAST(pickup_datetime AS DATE) AS pickup_date, count(*) AS n, sum(CAST(round(total_amount * 100) AS HUGEINT)) AS s
      FROM gold GROUP BY 1, 2)
