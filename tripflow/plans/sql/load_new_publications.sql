-- What became of each publication: a first run takes those before August, a
-- second one the corrected file of March and June (later_files).
, loads AS (SELECT 1 AS run, * FROM conformed UNION ALL BY NAME SELECT 2 AS run, * FROM later_files)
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
, publications AS (
    SELECT *, CASE WHEN published_at < TIMESTAMP '2023-08-01' THEN 1 ELSE 2 END AS run,
           (file_name, revision) IN (
               SELECT (file_name, CASE WHEN run = 2 AND file_name LIKE '%-03.parquet' THEN 2 ELSE 1 END) FROM loads
           ) AS has_data
    FROM trip_files WHERE published_at < TIMESTAMP '2023-09-01'
)
SELECT file_id, file_name, CAST(revision AS INTEGER) AS revision, run,
       CASE WHEN fleet NOT IN ('yellow', 'green') THEN 'unsupported' WHEN has_data THEN 'loaded' ELSE 'missing' END AS status,
       (SELECT count(*) FROM loads l WHERE l.run = p.run AND l.file_name = p.file_name) AS rows_read,
       (SELECT count(*) FROM versions v WHERE v.run = p.run AND v.file_name = p.file_name AND arrived = v.run) AS inserted,
       (SELECT count(*) FROM versions v WHERE v.run = p.run AND v.file_name = p.file_name AND arrived < v.run
            AND before IS DISTINCT FROM described) AS updated
FROM publications p
