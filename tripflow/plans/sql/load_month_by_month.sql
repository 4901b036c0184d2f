-- Gold after five monthly loads: a trip keeps the values of the last file that
-- holds it and the arrival of the first; of trips that share a gold key, the
-- one that arrived last counts.
, arrivals AS (
    SELECT *, row_number() OVER (newest) AS version, min(file_month) OVER (
               PARTITION BY taxi_type, vendor_id, pickup_datetime, dropoff_datetime,
                            pu_location_id, do_location_id, total_amount
           ) AS arrived
    FROM (SELECT *, CAST(regexp_extract(file_name, '-(\d\d)\.', 1) AS INTEGER) AS file_month FROM conformed)
    WINDOW newest AS (
        PARTITION BY taxi_type, vendor_id, pickup_datetime, dropoff_datetime,
                     pu_location_id, do_location_id, total_amount
        ORDER BY file_month DESC, passenger_count DESC NULLS LAST
    )
)
SELECT vendor_id, passenger_count, total_amount, pickup_datetime, dropoff_datetime,
       pickup_year, pickup_month, taxi_type
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY vendor_id, pickup_datetime, dropoff_datetime, taxi_type
        ORDER BY arrived DESC, total_amount DESC NULLS LAST, passenger_count DESC NULLS LAST
    ) AS survivor_rank
    FROM arrivals
    WHERE version = 1 AND pickup_year = 2023 AND pickup_month BETWEEN 1 AND 5
      AND dropoff_datetime >= pickup_datetime AND total_amount IS NOT NULL
) WHERE survivor_rank = 1
