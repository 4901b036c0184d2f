-- Trips in progress are counted at every pickup and every midnight, as their
-- number can only rise there.
, trips AS (SELECT taxi_type, pickup_datetime AS started, dropoff_datetime AS ended FROM gold WHERE dropoff_datetime > pickup_datetime)
, dates AS (
    SELECT taxi_type, started, ended,
           unnest(generate_series(date_trunc('day', started), ended - INTERVAL 1 MICROSECOND, INTERVAL 1 DAY)) AS midnight
    FROM trips
)
, moments AS (SELECT taxi_type, started AS moment FROM trips UNION SELECT taxi_type, midnight FROM dates)
, busy AS (
    SELECT m.taxi_type, m.moment, count(*) AS in_progress
    FROM moments m JOIN trips t ON t.taxi_type = m.taxi_type AND t.started <= m.moment AND t.ended > m.moment GROUP BY ALL
)
, peaks AS (
    SELECT taxi_type, CAST(moment AS DATE) AS trip_date, max(in_progress) AS peak_trips, arg_max(moment, (in_progress, -epoch_us(moment))) AS peak_at
    FROM busy GROUP BY ALL
)
, driven AS (
    SELECT taxi_type, CAST(midnight AS DATE) AS trip_date,
           CAST(sum(date_diff('second', greatest(started, midnight), least(ended, midnight + INTERVAL 1 DAY))) AS BIGINT) AS busy_seconds
    FROM dates GROUP BY ALL
)
SELECT taxi_type, trip_date, peak_trips, peak_at, busy_seconds FROM peaks JOIN driven USING (taxi_type, trip_date)
