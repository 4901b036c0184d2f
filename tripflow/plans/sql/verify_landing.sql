, expected AS (
    SELECT fleet, CAST(m AS INTEGER) AS data_month,
           fleet || '_tripdata_2023-' || lpad(CAST(m AS VARCHAR), 2, '0') || '.parquet' AS file_name
    FROM (VALUES ('yellow'), ('green')) f(fleet), range(1, 7) r(m)
), published AS (
    SELECT file_name FROM yellow_trips_v1 UNION SELECT file_name FROM yellow_trips_v2 UNION SELECT file_name FROM green_trips
)
SELECT e.fleet, e.data_month, e.file_name, c.latest_revision IS NOT NULL AS listed, c.latest_revision,
       e.file_name IN (SELECT file_name FROM published WHERE file_name IS NOT NULL) AS landed
FROM expected e
LEFT JOIN (SELECT file_name, CAST(max(revision) AS INTEGER) AS latest_revision FROM trip_files
           WHERE fleet IN ('yellow', 'green') GROUP BY 1) c USING (file_name)
