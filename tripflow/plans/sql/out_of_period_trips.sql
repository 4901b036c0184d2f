SELECT file_name, pickup_year, pickup_month, CAST(count(*) AS BIGINT) AS rows
FROM silver
WHERE pickup_datetime IS NULL
   OR pickup_year <> CAST(regexp_extract(file_name, '(\d{4})-(\d{2})\.parquet$', 1) AS INTEGER)
   OR pickup_month <> CAST(regexp_extract(file_name, '(\d{4})-(\d{2})\.parquet$', 2) AS INTEGER)
GROUP BY 1, 2, 3
