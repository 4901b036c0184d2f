SELECT pickup_date, CAST(trips AS BIGINT) AS trips, CAST(hour AS INTEGER) AS busiest_hour,
       CAST(hour_trips AS BIGINT) AS hour_trips,
       CAST((2 * hour_trips * 10000 + trips) // (2 * trips) / 10000.0 AS DOUBLE) AS hour_share
FROM (SELECT pickup_date, hour, hour_trips, sum(hour_trips) OVER (PARTITION BY pickup_date) AS trips,
             row_number() OVER (PARTITION BY pickup_date ORDER BY hour_trips DESC, hour) AS r
      FROM (SELECT CAST(pickup_datetime AS DATE) AS pickup_date, hour(pickup_datetime) AS hour, count(*) AS hour_trips
            FROM gold GROUP BY 1, 2))
WHERE r = 1
