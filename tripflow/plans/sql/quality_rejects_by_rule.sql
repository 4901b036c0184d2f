SELECT taxi_type, outcome, CAST(count(*) AS BIGINT) AS rows
FROM (SELECT taxi_type,
             CASE WHEN NOT coalesce(pickup_year = 2023 AND pickup_month BETWEEN 1 AND 5, false) THEN 'out_of_period'
                  WHEN pickup_datetime IS NULL THEN 'null_pickup'
                  WHEN dropoff_datetime IS NULL THEN 'null_dropoff'
                  WHEN total_amount IS NULL THEN 'null_total'
                  WHEN dropoff_datetime < pickup_datetime THEN 'dropoff_before_pickup'
                  WHEN row_number() OVER (PARTITION BY vendor_id, pickup_datetime, dropoff_datetime, taxi_type,
                                          (pickup_year = 2023 AND pickup_month BETWEEN 1 AND 5 AND pickup_datetime IS NOT NULL
                                           AND dropoff_datetime IS NOT NULL AND total_amount IS NOT NULL
                                           AND dropoff_datetime >= pickup_datetime)
                                          ORDER BY total_amount DESC NULLS LAST, passenger_count DESC NULLS LAST) = 1
                  THEN 'kept' ELSE 'collapsed' END AS outcome
      FROM silver)
GROUP BY 1, 2
