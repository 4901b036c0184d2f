SELECT taxi_type, vendor_id, CAST(trips AS BIGINT) AS trips, CAST(flagged AS BIGINT) AS flagged,
       CAST((2 * flagged * 10000 + trips) // (2 * trips) / 10000.0 AS DOUBLE) AS share
FROM (SELECT taxi_type, vendor_id, count(*) AS trips,
             count(*) FILTER (WHERE upper(trim(store_and_fwd_flag)) = 'Y') AS flagged
      FROM valid GROUP BY 1, 2)
