SELECT taxi_type, pickup_year, pickup_month, CAST(s / 100.0 AS DOUBLE) AS revenue,
       CAST(sum(s) OVER (PARTITION BY taxi_type, pickup_year ORDER BY pickup_month
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / 100.0 AS DOUBLE) AS running_revenue
FROM (SELECT taxi_type, pickup_year, pickup_month, sum(CAST(round(total_amount * 100) AS HUGEINT)) AS s FROM gold GROUP BY 1, 2, 3)
