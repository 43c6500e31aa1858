-- Every distinct pickup or dropoff second of a valid trip, keyed by epoch seconds, with calendar parts.
WITH __TRIP_CTES__,
stamps AS (
    SELECT DISTINCT datestamptime FROM (
        SELECT pickup_datetime AS datestamptime FROM trips
        UNION ALL SELECT dropoff_datetime FROM trips)
    WHERE datestamptime IS NOT NULL
)
SELECT CAST(epoch(datestamptime) AS BIGINT) AS datetime_id, datestamptime,
    CAST(year(datestamptime) AS BIGINT) AS year, CAST(month(datestamptime) AS BIGINT) AS month,
    CAST(day(datestamptime) AS BIGINT) AS day, CAST(hour(datestamptime) AS BIGINT) AS hour,
    CAST(minute(datestamptime) AS BIGINT) AS minute, CAST(dayofweek(datestamptime) + 1 AS BIGINT) AS weekday
FROM stamps
