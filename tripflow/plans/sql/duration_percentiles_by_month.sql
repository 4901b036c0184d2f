SELECT taxi_type, pickup_year, pickup_month, CAST(count(*) AS BIGINT) AS trips,
       CAST(quantile_disc(date_diff('second', pickup_datetime, dropoff_datetime), 0.5) / 60.0 AS DOUBLE) AS p50_minutes,
       CAST(quantile_disc(date_diff('second', pickup_datetime, dropoff_datetime), 0.9) / 60.0 AS DOUBLE) AS p90_minutes
FROM gold GROUP BY 1, 2, 3
