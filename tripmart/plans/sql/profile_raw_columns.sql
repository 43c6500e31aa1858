-- Rows, NULLs and distinct values of every raw column per service and file month.
SELECT 'yellow' AS service, yearmonth, lower(column_name) AS column_name, count(*) AS row_count, count(*) - count(value) AS null_rows,
    count(DISTINCT CASE value WHEN '-0.0' THEN '0.0' ELSE value END) AS distinct_values
FROM (SELECT yearmonth, CAST(COLUMNS(* EXCLUDE yearmonth) AS VARCHAR) FROM raw_yellow_trips)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE yearmonth))) GROUP BY ALL
UNION ALL
SELECT 'green' AS service, yearmonth, lower(column_name) AS column_name, count(*) AS row_count, count(*) - count(value) AS null_rows,
    count(DISTINCT CASE value WHEN '-0.0' THEN '0.0' ELSE value END) AS distinct_values
FROM (SELECT yearmonth, CAST(COLUMNS(* EXCLUDE yearmonth) AS VARCHAR) FROM raw_green_trips)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE yearmonth))) GROUP BY ALL
UNION ALL
SELECT 'fhv' AS service, yearmonth, lower(column_name) AS column_name, count(*) AS row_count, count(*) - count(value) AS null_rows,
    count(DISTINCT CASE value WHEN '-0.0' THEN '0.0' ELSE value END) AS distinct_values
FROM (SELECT yearmonth, CAST(COLUMNS(* EXCLUDE yearmonth) AS VARCHAR) FROM raw_fhv_trips)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE yearmonth))) GROUP BY ALL
UNION ALL
SELECT 'fhvhv' AS service, yearmonth, lower(column_name) AS column_name, count(*) AS row_count, count(*) - count(value) AS null_rows,
    count(DISTINCT CASE value WHEN '-0.0' THEN '0.0' ELSE value END) AS distinct_values
FROM (SELECT yearmonth, CAST(COLUMNS(* EXCLUDE yearmonth) AS VARCHAR) FROM raw_fhvhv_trips)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE yearmonth))) GROUP BY ALL
