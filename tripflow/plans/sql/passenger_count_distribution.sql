SELECT taxi_type, passenger_count, CAST(trips AS BIGINT) AS trips,
       CAST((2 * trips * 10000 + total) // (2 * total) / 10000.0 AS DOUBLE) AS share
FROM (SELECT taxi_type, passenger_count, count(*) AS trips,
             sum(count(*)) OVER (PARTITION BY taxi_type) AS total
      FROM gold GROUP BY 1, 2)
