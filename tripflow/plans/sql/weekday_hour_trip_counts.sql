SELECT CAST(dayofweek(pickup_datetime) + 1 AS INTEGER) AS day_number,
       CAST(hour(pickup_datetime) AS INTEGER) AS pickup_hour, CAST(count(*) AS BIGINT) AS trips
FROM gold GROUP BY 1, 2
