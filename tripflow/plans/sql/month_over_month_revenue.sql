SELECT m.taxi_type, m.pickup_year, m.pickup_month, CAST(m.s / 100.0 AS DOUBLE) AS revenue,
       CAST(p.s / 100.0 AS DOUBLE) AS prev_revenue,
       CASE WHEN p.s IS NOT NULL AND p.s <> 0 THEN
            CAST(sign((m.s - p.s) * 10000 * sign(p.s)) * ((2 * abs((m.s - p.s) * 10000 * sign(p.s)) + (abs(p.s))) // (2 * (abs(p.s)))) / 100.0 AS DOUBLE) END AS change_pct
FROM (SELECT taxi_type, pickup_year, pickup_month, pickup_year * 12 + pickup_month - 1 AS period,
             sum(CAST(round(total_amount * 100) AS HUGEINT)) AS s FROM gold GROUP BY 1, 2, 3) m
LEFT JOIN (SELECT taxi_type, pickup_year * 12 + pickup_month - 1 AS period, sum(CAST(round(total_amount * 100) AS HUGEINT)) AS s
           FROM gold GROUP BY 1, 2) p
  ON m.taxi_type = p.taxi_type AND m.period = p.period + 1
