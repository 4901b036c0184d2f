SELECT pickup_year, pickup_month, CAST(sign(s) * ((2 * abs(s) + (n)) // (2 * (n))) / 100.0 AS DOUBLE) AS avg_total_amount
FROM (SELECT pickup_year, pickup_month, sum(CAST(round(total_amount * 100) AS HUGEINT)) AS s, count(total_amount) AS n
      FROM gold WHERE taxi_type = 'yellow' GROUP BY pickup_year, pickup_month)
ORDER BY pickup_year, pickup_month
