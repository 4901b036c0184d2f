-- Charges and refunds of valid trips, paired by a join on opposite totals.
, money AS (SELECT *, CAST(total_amount AS DECIMAL(18, 2)) AS amount FROM valid)
, paired AS (
    SELECT m.*, EXISTS (
        SELECT 1 FROM money o
        WHERE o.taxi_type = m.taxi_type AND o.vendor_id IS NOT DISTINCT FROM m.vendor_id
          AND o.pickup_datetime = m.pickup_datetime AND o.dropoff_datetime = m.dropoff_datetime
          AND o.pu_location_id IS NOT DISTINCT FROM m.pu_location_id
          AND o.do_location_id IS NOT DISTINCT FROM m.do_location_id AND o.total_amount = -m.total_amount
    ) AS has_opposite
    FROM money m
)
SELECT taxi_type, pickup_month, count(*) FILTER (amount > 0) AS charges,
       CAST(coalesce(sum(amount) FILTER (amount > 0), 0) AS DOUBLE) AS gross_revenue,
       count(*) FILTER (amount > 0 AND has_opposite) AS reversed,
       CAST(coalesce(sum(amount) FILTER (amount > 0 AND has_opposite), 0) AS DOUBLE) AS reversed_amount,
       count(*) FILTER (amount < 0 AND NOT has_opposite) AS orphan_refunds,
       CAST(coalesce(sum(amount) FILTER (amount < 0 AND NOT has_opposite), 0) AS DOUBLE) AS orphan_amount,
       CAST(sum(amount) AS DOUBLE) AS net_revenue,
       avg(total_amount) FILTER (amount > 0 AND NOT has_opposite) AS avg_paid
FROM paired GROUP BY ALL
