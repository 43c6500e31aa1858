-- Raw rows, surviving rows and removed repeats per service and file month.
WITH __TRIP_CTES__,
raw_months AS (
    SELECT 'yellow' AS service, yearmonth, count(*) AS raw_rows FROM raw_yellow_trips GROUP BY yearmonth
    UNION ALL SELECT 'green', yearmonth, count(*) FROM raw_green_trips GROUP BY yearmonth
    UNION ALL SELECT 'fhv', yearmonth, count(*) FROM raw_fhv_trips GROUP BY yearmonth
    UNION ALL SELECT 'fhvhv', yearmonth, count(*) FROM raw_fhvhv_trips GROUP BY yearmonth
),
kept AS (
    SELECT 'yellow' AS service, yearmonth, count(*) AS kept_rows FROM staged_yellow GROUP BY yearmonth
    UNION ALL SELECT 'green', yearmonth, count(*) FROM staged_green GROUP BY yearmonth
    UNION ALL SELECT 'fhv', yearmonth, count(*) FROM staged_fhv GROUP BY yearmonth
    UNION ALL SELECT 'fhvhv', yearmonth, count(*) FROM staged_fhvhv GROUP BY yearmonth
)
SELECT r.service, CAST(r.yearmonth AS BIGINT) AS yearmonth, CAST(r.raw_rows AS BIGINT) AS raw_rows,
    CAST(coalesce(k.kept_rows, 0) AS BIGINT) AS kept_rows,
    CAST(r.raw_rows - coalesce(k.kept_rows, 0) AS BIGINT) AS removed_rows
FROM raw_months r LEFT JOIN kept k ON k.service = r.service AND k.yearmonth = r.yearmonth
