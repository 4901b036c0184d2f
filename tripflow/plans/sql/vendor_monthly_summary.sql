SELECT vendor_id, taxi_type, pickup_year, pickup_month, CAST(n_all AS BIGINT) AS trips,
       CAST(sign(st) * ((2 * abs(st) + (nt)) // (2 * (nt))) / 100.0 AS DOUBLE) AS avg_total_amount,
       CASE WHEN np > 0 THEN CAST(sign(sp) * ((2 * abs(sp) + (np)) // (2 * (np))) / 100.0 AS DOUBLE) END AS avg_passengers
FROM (SELECT vendor_id, taxi_type, pickup_year, pickup_month, count(*) AS n_all,
             sum(CAST(round(total_amount * 100) AS HUGEINT)) AS st, count(total_amount) AS nt,
             sum(CAST(round(passenger_count * 100) AS HUGEINT)) AS sp, count(passenger_count) AS np
      FROM gold GROUP BY 1, 2, 3, 4)
