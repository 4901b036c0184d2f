SELECT taxi_type, pickup_year, pickup_month, CAST(count(*) AS BIGINT) AS trips,
       CAST(sum(CAST(round(total_amount * 100) AS HUGEINT)) / 100.0 AS DOUBLE) AS revenue
FROM gold GROUP BY 1, 2, 3 ORDER BY 1, 2, 3
