-- Valid trips per service, pickup weekday (1 = Sunday) and pickup hour.
WITH __TRIP_CTES__
SELECT CAST(industry_type_id AS BIGINT) AS industry_type_id,
    CAST(dayofweek(pickup_datetime) + 1 AS BIGINT) AS weekday, CAST(hour(pickup_datetime) AS BIGINT) AS hour,
    CAST(count(*) AS BIGINT) AS trips
FROM trips GROUP BY ALL
