-- What three silver loads did: January to May, the same with the corrected file
-- of March (later_files), and June.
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
, brought AS (
    SELECT run, pickup_year, pickup_month, taxi_type, count(*) FILTER (arrived = run) AS inserted,
           count(*) FILTER (arrived < run AND before IS DISTINCT FROM described) AS updated,
           count(*) FILTER (arrived < run AND before IS NOT DISTINCT FROM described) AS unchanged
    FROM versions GROUP BY ALL
)
, read AS (SELECT run, pickup_year, pickup_month, taxi_type, count(*) AS rows_read FROM loads GROUP BY ALL)
, held AS (
    SELECT r.run, v.pickup_year, v.pickup_month, v.taxi_type, count(*) AS held
    FROM versions v JOIN (VALUES (1), (2), (3)) r(run) ON v.run = v.arrived AND v.arrived <= r.run GROUP BY ALL
)
SELECT h.run, h.pickup_year, h.pickup_month, h.taxi_type, coalesce(rows_read, 0) AS rows_read,
       coalesce(rows_read - inserted - updated - unchanged, 0) AS deduplicated, coalesce(inserted, 0) AS inserted,
       coalesce(updated, 0) AS updated, coalesce(unchanged, 0) AS unchanged,
       held - coalesce(inserted + updated + unchanged, 0) AS kept
FROM held h
LEFT JOIN read r ON r.run = h.run AND r.taxi_type = h.taxi_type
     AND r.pickup_year IS NOT DISTINCT FROM h.pickup_year AND r.pickup_month IS NOT DISTINCT FROM h.pickup_month
LEFT JOIN brought b ON b.run = h.run AND b.taxi_type = h.taxi_type
     AND b.pickup_year IS NOT DISTINCT FROM h.pickup_year AND b.pickup_month IS NOT DISTINCT FROM h.pickup_month
