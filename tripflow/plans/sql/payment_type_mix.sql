SELECT taxi_type, pickup_month, payment_type, CAST(trips AS BIGINT) AS trips,
       CAST((2 * trips * 10000 + total) // (2 * total) / 10000.0 AS DOUBLE) AS share
FROM (SELECT taxi_type, pickup_month, payment_type, count(*) AS trips,
             sum(count(*)) OVER (PARTITION BY taxi_type, pickup_month) AS total
      FROM valid GROUP BY 1, 2, 3)
