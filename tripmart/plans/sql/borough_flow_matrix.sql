-- Valid trips per file month between pickup and dropoff boroughs (NULL for no zone).
WITH __TRIP_CTES__
SELECT CAST(t.yearmonth AS BIGINT) AS yearmonth, p.borough AS pick_borough, d.borough AS drop_borough,
    CAST(count(*) AS BIGINT) AS trips
FROM trips t
LEFT JOIN taxi_zone_lookup p ON p.locationid = t.pickup_locationid
LEFT JOIN taxi_zone_lookup d ON d.locationid = t.dropoff_locationid
GROUP BY ALL
