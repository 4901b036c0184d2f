-- Silver and gold of one default-scope load (2023, months 1-5, yellow and
-- green), computed directly from the publisher tables. Shared opening of the
-- reference queries beside it; each of them continues with its own SELECT.
WITH conformed_raw AS (
    SELECT 'yellow' AS taxi_type, CAST(VendorID AS BIGINT) AS vendor_id,
           CAST(tpep_pickup_datetime AS TIMESTAMP) AS pickup_datetime,
           CAST(tpep_dropoff_datetime AS TIMESTAMP) AS dropoff_datetime,
           CAST(passenger_count AS DOUBLE) AS passenger_count, CAST(trip_distance AS DOUBLE) AS trip_distance,
           CAST(RatecodeID AS DOUBLE) AS rate_code_id, CAST(store_and_fwd_flag AS VARCHAR) AS store_and_fwd_flag,
           CAST(PULocationID AS BIGINT) AS pu_location_id, CAST(DOLocationID AS BIGINT) AS do_location_id,
           CAST(trunc(payment_type) AS BIGINT) AS payment_type, fare_amount, extra, mta_tax, tip_amount,
           tolls_amount, improvement_surcharge, total_amount, congestion_surcharge,
           CAST(airport_fee AS DOUBLE) AS airport_fee, file_name
    FROM yellow_trips_v1
    WHERE file_name IN ('yellow_tripdata_2023-01.parquet', 'yellow_tripdata_2023-02.parquet',
                        'yellow_tripdata_2023-03.parquet', 'yellow_tripdata_2023-04.parquet',
                        'yellow_tripdata_2023-05.parquet')
    UNION ALL
    SELECT 'yellow', CAST(VendorID AS BIGINT), CAST(tpep_pickup_datetime AS TIMESTAMP),
           CAST(tpep_dropoff_datetime AS TIMESTAMP), CAST(passenger_count AS DOUBLE), CAST(trip_distance AS DOUBLE),
           CAST(RatecodeID AS DOUBLE), CAST(store_and_fwd_flag AS VARCHAR), CAST(PULocationID AS BIGINT),
           CAST(DOLocationID AS BIGINT), CAST(trunc(payment_type) AS BIGINT), fare_amount, extra, mta_tax,
           tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge,
           CAST(Airport_fee AS DOUBLE), file_name
    FROM yellow_trips_v2
    WHERE file_name IN ('yellow_tripdata_2023-01.parquet', 'yellow_tripdata_2023-02.parquet',
                        'yellow_tripdata_2023-03.parquet', 'yellow_tripdata_2023-04.parquet',
                        'yellow_tripdata_2023-05.parquet')
    UNION ALL
    SELECT 'green', CAST(VendorID AS BIGINT), CAST(lpep_pickup_datetime AS TIMESTAMP),
           CAST(lpep_dropoff_datetime AS TIMESTAMP), CAST(passenger_count AS DOUBLE), CAST(trip_distance AS DOUBLE),
           CAST(RatecodeID AS DOUBLE), CAST(store_and_fwd_flag AS VARCHAR), CAST(PULocationID AS BIGINT),
           CAST(DOLocationID AS BIGINT), CAST(trunc(payment_type) AS BIGINT), fare_amount, extra, mta_tax,
           tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge,
           CAST(NULL AS DOUBLE), file_name
    FROM green_trips
    WHERE file_name IN ('green_tripdata_2023-01.parquet', 'green_tripdata_2023-02.parquet',
                        'green_tripdata_2023-03.parquet', 'green_tripdata_2023-04.parquet',
                        'green_tripdata_2023-05.parquet')
),
conformed AS (
    SELECT *, CAST(year(pickup_datetime) AS INTEGER) AS pickup_year,
           CAST(month(pickup_datetime) AS INTEGER) AS pickup_month
    FROM conformed_raw
),
silver AS (
    SELECT * EXCLUDE (survivor_rank) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY taxi_type, vendor_id, pickup_datetime, dropoff_datetime,
                         pu_location_id, do_location_id, total_amount
            ORDER BY passenger_count DESC NULLS LAST, trip_distance DESC NULLS LAST,
                     rate_code_id DESC NULLS LAST, store_and_fwd_flag DESC NULLS LAST,
                     payment_type DESC NULLS LAST, fare_amount DESC NULLS LAST, extra DESC NULLS LAST,
                     mta_tax DESC NULLS LAST, tip_amount DESC NULLS LAST, tolls_amount DESC NULLS LAST,
                     improvement_surcharge DESC NULLS LAST, congestion_surcharge DESC NULLS LAST,
                     airport_fee DESC NULLS LAST, file_name DESC NULLS LAST,
                     pickup_year DESC NULLS LAST, pickup_month DESC NULLS LAST
        ) AS survivor_rank
        FROM conformed
    ) WHERE survivor_rank = 1
),
valid AS (
    SELECT * FROM silver
    WHERE pickup_year = 2023 AND pickup_month BETWEEN 1 AND 5
      AND pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL AND total_amount IS NOT NULL
      AND dropoff_datetime >= pickup_datetime
),
gold AS (
    SELECT vendor_id, passenger_count, total_amount, pickup_datetime, dropoff_datetime,
           pickup_year, pickup_month, taxi_type
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY vendor_id, pickup_datetime, dropoff_datetime, taxi_type
            ORDER BY total_amount DESC NULLS LAST, passenger_count DESC NULLS LAST
        ) AS survivor_rank
        FROM valid
    ) WHERE survivor_rank = 1
)
