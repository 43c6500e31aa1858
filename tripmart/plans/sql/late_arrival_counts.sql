-- Raw rows per service and file month whose pickup month is before or after the file month.
WITH pickups AS (
    SELECT 'yellow' AS service, yearmonth, timezone('UTC', tpep_pickup_datetime) AS p FROM raw_yellow_trips
    UNION ALL SELECT 'green', yearmonth, timezone('UTC', lpep_pickup_datetime) FROM raw_green_trips
    UNION ALL SELECT 'fhv', yearmonth, timezone('UTC', pickup_datetime) FROM raw_fhv_trips
    UNION ALL SELECT 'fhvhv', yearmonth, timezone('UTC', pickup_datetime) FROM raw_fhvhv_trips
)
SELECT service, CAST(yearmonth AS BIGINT) AS yearmonth,
    CAST(count(*) AS BIGINT) AS total_rows,
    CAST(count(*) FILTER (WHERE year(p) * 100 + month(p) < yearmonth) AS BIGINT) AS earlier_rows,
    CAST(count(*) FILTER (WHERE year(p) * 100 + month(p) > yearmonth) AS BIGINT) AS later_rows,
    CAST(count(*) FILTER (WHERE p IS NULL) AS BIGINT) AS null_pickup_rows
FROM pickups GROUP BY service, yearmonth
