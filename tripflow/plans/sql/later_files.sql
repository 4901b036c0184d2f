-- Trips of the files that come after the first load: the corrected yellow file
-- of March and the yellow file of June. Shared by the queries that use them.
, later_files AS (
    SELECT *, CAST(year(pickup_datetime) AS INTEGER) AS pickup_year, CAST(month(pickup_datetime) AS INTEGER) AS pickup_month
    FROM (
        SELECT 'yellow' AS taxi_type, CAST(VendorID AS BIGINT) AS vendor_id,
               CAST(tpep_pickup_datetime AS TIMESTAMP) AS pickup_datetime,
               CAST(tpep_dropoff_datetime AS TIMESTAMP) AS dropoff_datetime,
               CAST(passenger_count AS DOUBLE) AS passenger_count, CAST(trip_distance AS DOUBLE) AS trip_distance,
               CAST(RatecodeID AS DOUBLE) AS rate_code_id, CAST(store_and_fwd_flag AS VARCHAR) AS store_and_fwd_flag,
               CAST(PULocationID AS BIGINT) AS pu_location_id, CAST(DOLocationID AS BIGINT) AS do_location_id,
               CAST(trunc(payment_type) AS BIGINT) AS payment_type, fare_amount, extra, mta_tax, tip_amount,
               tolls_amount, improvement_surcharge, total_amount, congestion_surcharge,
               CAST(Airport_fee AS DOUBLE) AS airport_fee, file_name
        FROM (
            SELECT * FROM yellow_trips_restated
            UNION ALL BY NAME
            SELECT * FROM yellow_trips_v2 WHERE file_name = 'yellow_tripdata_2023-06.parquet'
        )
    )
)
