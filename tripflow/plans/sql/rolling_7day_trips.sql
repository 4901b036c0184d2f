SELECT f.taxi_type, CAST(d.pickup_date AS DATE) AS pickup_date, CAST(coalesce(c.n, 0) AS BIGINT) AS trips,
       CAST((2 * sum(coalesce(c.n, 0)) OVER w * 100 + count(*) OVER w) // (2 * count(*) OVER w) / 100.0 AS DOUBLE) AS avg_7d
FROM (SELECT DISTINCT taxi_type FROM gold) f
CROSS JOIN (SELECT unnest(generate_series(DATE '2023-01-01', DATE '2023-05-31', INTERVAL 1 DAY)) AS pickup_date) d
LEFT JOIN (SELECT taxi_type, CAST(pickup_datetime AS DATE) AS pickup_date, count(*) AS n FROM gold GROUP BY 1, 2) c
  ON c.taxi_type = f.taxi_type AND c.pickup_date = CAST(d.pickup_date AS DATE)
WINDOW w AS (PARTITION BY f.taxi_type ORDER BY d.pickup_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
