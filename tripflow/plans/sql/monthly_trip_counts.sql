SELECT s.taxi_type, s.pickup_year, s.pickup_month, CAST(s.n AS BIGINT) AS silver_rows,
       CAST(coalesce(g.n, 0) AS BIGINT) AS gold_rows
FROM (SELECT taxi_type, pickup_year, pickup_month, count(*) AS n FROM silver GROUP BY 1, 2, 3) s
LEFT JOIN (SELECT taxi_type, pickup_year, pickup_month, count(*) AS n FROM gold GROUP BY 1, 2, 3) g
  ON s.taxi_type = g.taxi_type AND s.pickup_year IS NOT DISTINCT FROM g.pickup_year
 AND s.pickup_month IS NOT DISTINCT FROM g.pickup_month
