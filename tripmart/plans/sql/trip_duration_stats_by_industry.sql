-- Trip duration statistics (whole seconds) per file month and service over valid trips.
WITH __TRIP_CTES__,
durations AS (
    SELECT yearmonth, industry_type_id, epoch(dropoff_datetime) - epoch(pickup_datetime) AS seconds FROM trips
)
SELECT CAST(yearmonth AS BIGINT) AS yearmonth, CAST(industry_type_id AS BIGINT) AS industry_type_id,
    CAST(count(*) AS BIGINT) AS trips, CAST(min(seconds) AS BIGINT) AS min_seconds,
    CAST(max(seconds) AS BIGINT) AS max_seconds, CAST(avg(seconds) AS DOUBLE) AS avg_seconds
FROM durations GROUP BY yearmonth, industry_type_id
