SELECT pickup_year, pickup_month, taxi_type, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT file_name) AS BIGINT) AS files
FROM silver GROUP BY 1, 2, 3
