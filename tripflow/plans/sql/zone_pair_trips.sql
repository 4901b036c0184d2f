SELECT pu_location_id, do_location_id, CAST(n AS BIGINT) AS trips,
       CASE WHEN nd > 0 THEN CAST(sign(sd) * ((2 * abs(sd) + (nd)) // (2 * (nd))) / 100.0 AS DOUBLE) END AS avg_distance,
       CAST(sign(st) * ((2 * abs(st) + (nt)) // (2 * (nt))) / 100.0 AS DOUBLE) AS avg_total_amount
FROM (SELECT pu_location_id, do_location_id, count(*) AS n,
             sum(CAST(round(trip_distance * 100) AS HUGEINT)) AS sd, count(trip_distance) AS nd,
             sum(CAST(round(total_amount * 100) AS HUGEINT)) AS st, count(total_amount) AS nt
      FROM valid GROUP BY 1, 2)
