-- Valid trips whose pickup or dropoff id is NULL or has no zone row, per service, role and id.
WITH __TRIP_CTES__,
ends AS (
    SELECT CASE industry_type_id WHEN 0 THEN 'yellow' WHEN 1 THEN 'green' WHEN 2 THEN 'fhv' ELSE 'fhvhv' END AS service,
        'pickup' AS role, pickup_locationid AS locationid FROM trips
    UNION ALL
    SELECT CASE industry_type_id WHEN 0 THEN 'yellow' WHEN 1 THEN 'green' WHEN 2 THEN 'fhv' ELSE 'fhvhv' END,
        'dropoff', dropoff_locationid FROM trips
)
SELECT service, role, CAST(locationid AS BIGINT) AS locationid, CAST(count(*) AS BIGINT) AS trips
FROM ends
WHERE locationid IS NULL OR locationid NOT IN (SELECT locationid FROM taxi_zone_lookup)
GROUP BY ALL
