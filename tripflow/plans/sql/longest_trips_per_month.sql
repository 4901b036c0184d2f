SELECT taxi_type, pickup_year, pickup_month, CAST(rank AS INTEGER) AS rank, vendor_id, pickup_datetime,
       dropoff_datetime, CAST(secs / 60.0 AS DOUBLE) AS minutes, total_amount
FROM (SELECT *, date_diff('second', pickup_datetime, dropoff_datetime) AS secs,
             row_number() OVER (PARTITION BY taxi_type, pickup_year, pickup_month
                                ORDER BY date_diff('second', pickup_datetime, dropoff_datetime) DESC,
                                         pickup_datetime ASC, vendor_id ASC NULLS FIRST) AS rank
      FROM gold)
WHERE rank <= 5
