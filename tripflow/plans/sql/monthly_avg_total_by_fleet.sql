SELECT taxi_type, pickup_year, pickup_month, CAST(n_all AS BIGINT) AS trips, CAST(sign(s) * ((2 * abs(s) + (n)) // (2 * (n))) / 100.0 AS DOUBLE) AS avg_total_amount
FROM (SELECT taxi_type, pickup_year, pickup_month, count(*) AS n_all, sum(CAST(round(total_amount * 100) AS HUGEINT)) AS s, count(total_amount) AS n
      FROM gold GROUP BY 1, 2, 3)
ORDER BY taxi_type, pickup_year, pickup_month
