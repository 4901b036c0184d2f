SELECT taxi_type, vendor_id, pickup_datetime, dropoff_datetime, pu_location_id, do_location_id, total_amount,
       list_filter([CASE WHEN taxi_type IS NULL THEN 'taxi_type' END, CASE WHEN vendor_id IS NULL THEN 'vendor_id' END,
                    CASE WHEN pickup_datetime IS NULL THEN 'pickup_datetime' END,
                    CASE WHEN dropoff_datetime IS NULL THEN 'dropoff_datetime' END,
                    CASE WHEN pu_location_id IS NULL THEN 'pu_location_id' END,
                    CASE WHEN do_location_id IS NULL THEN 'do_location_id' END,
                    CASE WHEN total_amount IS NULL THEN 'total_amount' END], lambda x: x IS NOT NULL) AS null_columns
FROM silver
WHERE taxi_type IS NULL OR vendor_id IS NULL OR pickup_datetime IS NULL OR dropoff_datetime IS NULL
   OR pu_location_id IS NULL OR do_location_id IS NULL OR total_amount IS NULL
