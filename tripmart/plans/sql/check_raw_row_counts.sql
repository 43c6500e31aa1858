-- The raw green and yellow tables must not be empty.
SELECT 'raw_green_trips' AS table_name, CAST(count(*) AS BIGINT) AS row_count,
    CASE WHEN count(*) > 0 THEN 'pass' ELSE 'fail' END AS status FROM raw_green_trips
UNION ALL
SELECT 'raw_yellow_trips', CAST(count(*) AS BIGINT), CASE WHEN count(*) > 0 THEN 'pass' ELSE 'fail' END FROM raw_yellow_trips
