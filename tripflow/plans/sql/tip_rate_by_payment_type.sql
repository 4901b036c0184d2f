SELECT payment_type, pickup_month, CAST(n AS BIGINT) AS trips,
       CAST(sign(tip * 10000) * ((2 * abs(tip * 10000) + (fare)) // (2 * (fare))) / 10000.0 AS DOUBLE) AS tip_rate
FROM (SELECT payment_type, pickup_month, count(*) AS n, sum(CAST(round(tip_amount * 100) AS HUGEINT)) AS tip, sum(CAST(round(fare_amount * 100) AS HUGEINT)) AS fare
      FROM valid WHERE fare_amount > 0 GROUP BY 1, 2)
