SELECT r.file_name, CAST(r.n AS BIGINT) AS rows, CAST(d.n AS BIGINT) AS distinct_rows,
       CAST(s.n AS BIGINT) AS silver_keys, CAST(g.n AS BIGINT) AS gold_keys
FROM (SELECT file_name, count(*) AS n FROM conformed GROUP BY 1) r
JOIN (SELECT file_name, count(*) AS n FROM (SELECT DISTINCT * FROM conformed) GROUP BY 1) d USING (file_name)
JOIN (SELECT file_name, count(*) AS n FROM (SELECT DISTINCT file_name, taxi_type, vendor_id, pickup_datetime, dropoff_datetime,
                                             pu_location_id, do_location_id, total_amount FROM conformed) GROUP BY 1) s USING (file_name)
JOIN (SELECT file_name, count(*) AS n FROM (SELECT DISTINCT file_name, vendor_id, pickup_datetime, dropoff_datetime, taxi_type
                                             FROM conformed) GROUP BY 1) g USING (file_name)
