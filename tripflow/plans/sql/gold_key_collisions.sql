SELECT vendor_id, pickup_datetime, dropoff_datetime, taxi_type, CAST(count(*) AS BIGINT) AS silver_rows,
       CAST(count(DISTINCT total_amount) AS BIGINT) AS distinct_totals,
       CAST(count(DISTINCT (pu_location_id, do_location_id)) AS BIGINT) AS distinct_zone_pairs
FROM valid GROUP BY 1, 2, 3, 4 HAVING count(*) > 1
