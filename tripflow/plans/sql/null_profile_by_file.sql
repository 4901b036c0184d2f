SELECT file_name, 'taxi_type' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE taxi_type IS NULL) AS BIGINT) AS nulls FROM conformed GROUP BY file_name
UNION ALL SELECT file_name, 'vendor_id' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE vendor_id IS NULL) AS BIGINT) AS nulls FROM conformed GROUP BY file_name
UNION ALL SELECT file_name, 'pickup_datetime' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE pickup_datetime IS NULL) AS BIGINT) AS nulls FROM conformed GROUP BY file_name
UNION ALL SELECT file_name, 'dropoff_datetime' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE dropoff_datetime IS NULL) AS BIGINT) AS nulls FROM conformed GROUP BY file_name
UNION ALL SELECT file_name, 'passenger_count' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE passenger_count IS NULL) AS BIGINT) AS nulls FROM conformed GROUP BY file_name
UNION ALL SELECT file_name, 'trip_distance' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE trip_distance IS NULL) AS BIGINT) AS nulls FROM conformed GROUP BY file_name
UNION ALL SELECT file_name, 'rate_code_id' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE rate_code_id IS NULL) AS BIGINT) AS nulls FROM conformed GROUP BY file_name
UNION ALL SELECT file_name, 'store_and_fwd_flag' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE store_and_fwd_flag IS NULL) AS BIGINT) AS nulls FROM conformed GROUP BY file_name
UNION ALL SELECT file_name, 'pu_location_id' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE pu_location_id IS NULL) AS BIGINT) AS nulls FROM conformed GROUP BY file_name
UNION ALL SELECT file_name, 'do_location_id' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE do_location_id IS NULL) AS BIGINT) AS nulls FROM conformed GROUP BY file_name
UNION ALL SELECT file_name, 'payment_type' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE payment_type IS NULL) AS BIGINT) AS nulls FROM conformed GROUP BY file_name
UNION ALL SELECT file_name, 'fare_amount' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE fare_amount IS NULL) AS BIGINT) AS nulls FROM conformed GROUP BY file_name
UNION ALL SELECT file_name, 'extra' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE extra IS NULL) AS BIGINT) AS nulls FROM conformed GROUP BY file_name
UNION ALL SELECT file_name, 'mta_tax' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE mta_tax IS NULL) AS BIGINT) AS nulls FROM conformed GROUP BY file_name
UNION ALL SELECT file_name, 'tip_amount' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE tip_amount IS NULL) AS BIGINT) AS nulls FROM conformed GROUP BY file_name
UNION ALL SELECT file_name, 'tolls_amount' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE tolls_amount IS NULL) AS BIGINT) AS nulls FROM conformed GROUP BY file_name
UNION ALL SELECT file_name, 'improvement_surcharge' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE improvement_surcharge IS NULL) AS BIGINT) AS nulls FROM conformed GROUP BY file_name
UNION ALL SELECT file_name, 'total_amount' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE total_amount IS NULL) AS BIGINT) AS nulls FROM conformed GROUP BY file_name
UNION ALL SELECT file_name, 'congestion_surcharge' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE congestion_surcharge IS NULL) AS BIGINT) AS nulls FROM conformed GROUP BY file_name
UNION ALL SELECT file_name, 'airport_fee' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE airport_fee IS NULL) AS BIGINT) AS nulls FROM conformed GROUP BY file_name
