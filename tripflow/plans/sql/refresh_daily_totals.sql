-- Daily totals of gold after three loads: January to May, the same with the
-- corrected file of March (later_files), and June.
, loads AS (
    SELECT 1 AS run, * FROM conformed
    UNION ALL BY NAME SELECT 2 AS run, * FROM conformed WHERE file_name <> 'yellow_tripdata_2023-03.parquet'
    UNION ALL BY NAME
    SELECT CASE file_name WHEN 'yellow_tripdata_2023-03.parquet' THEN 2 ELSE 3 END AS run, * FROM later_files
)
, versions AS (  -- each trip as each run brought it, with what the run before had
    SELECT *, min(run) OVER trip AS arrived, lag(described) OVER (trip ORDER BY run) AS before
    FROM (
        SELECT *, row(passenger_count, trip_distance, rate_code_id, store_and_fwd_flag, payment_type, fare_amount, extra,
                      mta_tax, tip_amount, tolls_amount, improvement_surcharge, congestion_surcharge, airport_fee,
                      file_name) AS described,
               row_number() OVER (
                   PARTITION BY run, taxi_type, vendor_id, pickup_datetime, dropoff_datetime,
                                pu_location_id, do_location_id, total_amount
                   ORDER BY passenger_count DESC NULLS LAST, trip_distance DESC NULLS LAST,
                            rate_code_id DESC NULLS LAST, store_and_fwd_flag DESC NULLS LAST,
                            payment_type DESC NULLS LAST, fare_amount DESC NULLS LAST, extra DESC NULLS LAST,
                            mta_tax DESC NULLS LAST, tip_amount DESC NULLS LAST, tolls_amount DESC NULLS LAST,
                            improvement_surcharge DESC NULLS LAST, congestion_surcharge DESC NULLS LAST,
                            airport_fee DESC NULLS LAST, file_name DESC NULLS LAST
               ) AS repeat
        FROM loads
    ) WHERE repeat = 1
    WINDOW trip AS (PARTITION BY taxi_type, vendor_id, pickup_datetime, dropoff_datetime,
                                 pu_location_id, do_location_id, total_amount)
)
, known AS (  -- silver after each run: of each trip, the last version so far
    SELECT r.run AS after_run, v.*, row_number() OVER (
               PARTITION BY r.run, taxi_type, vendor_id, pickup_datetime, dropoff_datetime,
                            pu_location_id, do_location_id, total_amount ORDER BY v.run DESC
           ) AS newest
    FROM versions v JOIN (VALUES (1), (2), (3)) r(run) ON v.run <= r.run
)
, gold_after AS (
    SELECT *, lag(row(passenger_count, total_amount)) OVER (
               PARTITION BY vendor_id, pickup_datetime, dropoff_datetime, taxi_type ORDER BY after_run
           ) IS NOT DISTINCT FROM row(passenger_count, total_amount) AS same
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY after_run, vendor_id, pickup_datetime, dropoff_datetime, taxi_type
            ORDER BY arrived DESC, total_amount DESC NULLS LAST, passenger_count DESC NULLS LAST
        ) AS survivor_rank
        FROM known
        WHERE newest = 1 AND pickup_year = 2023 AND dropoff_datetime >= pickup_datetime AND total_amount IS NOT NULL
          AND (after_run < 3 AND pickup_month BETWEEN 1 AND 5 OR after_run = 3 AND pickup_month = 6)
    ) WHERE survivor_rank = 1
)
SELECT taxi_type, CAST(pickup_datetime AS DATE) AS pickup_date, count(*) FILTER (latest) AS trips,
       coalesce(sum(passenger_count) FILTER (latest), 0.0) AS passengers,
       CAST(sum(CAST(total_amount AS DECIMAL(18, 2))) FILTER (latest) AS DOUBLE) AS revenue,
       CAST(sum(date_diff('second', pickup_datetime, dropoff_datetime)) FILTER (latest) AS BIGINT) AS trip_seconds,
       max(after_run) FILTER (NOT same) AS refreshed_in_run
FROM (SELECT *, after_run >= 2 AS latest FROM gold_after)
GROUP BY ALL
