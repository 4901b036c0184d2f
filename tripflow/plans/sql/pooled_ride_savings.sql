-- Trips are taken in order of pickup: one that can share with the trip before it
-- does so if that trip is still alone, which holds for every second one in a row.
, trips AS (
    SELECT DISTINCT taxi_type, vendor_id, pickup_datetime, dropoff_datetime, pu_location_id, do_location_id
    FROM valid
    WHERE total_amount > 0 AND pu_location_id NOT IN (264, 265) AND do_location_id NOT IN (264, 265)
)
, numbered AS (
    SELECT pu_location_id, do_location_id, pickup_datetime,
           row_number() OVER zone_pair AS place,
           coalesce(pickup_datetime > lag(pickup_datetime) OVER zone_pair + INTERVAL 300 SECOND, true) AS too_late
    FROM trips
    WINDOW zone_pair AS (PARTITION BY pu_location_id, do_location_id ORDER BY pickup_datetime, taxi_type, vendor_id, dropoff_datetime)
)
, since AS (
    SELECT *, place - max(CASE WHEN too_late THEN place END) OVER (PARTITION BY pu_location_id, do_location_id ORDER BY place) AS followers
    FROM numbered
)
SELECT pu_location_id, do_location_id, count(*) AS trips, count(*) FILTER (followers % 2 = 1) AS rides_saved,
       count(*) FILTER (followers % 2 = 1) / count(*) AS saved_share
FROM since GROUP BY ALL
