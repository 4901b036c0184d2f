SELECT taxi_type, pickup_year, pickup_month, CAST(n AS BIGINT) AS trips, CAST(neg AS BIGINT) AS negative_trips,
       CAST(coalesce(s, 0) / 100.0 AS DOUBLE) AS negative_sum,
       CAST((2 * neg * 10000 + n) // (2 * n) / 10000.0 AS DOUBLE) AS negative_share
FROM (SELECT taxi_type, pickup_year, pickup_month, count(*) AS n,
             count(*) FILTER (WHERE total_amount < 0) AS neg,
             sum(CAST(round(total_amount * 100) AS HUGEINT)) FILTER (WHERE total_amount < 0) AS s
      FROM gold GROUP BY 1, 2, 3)
