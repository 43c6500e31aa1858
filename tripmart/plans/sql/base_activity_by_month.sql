-- Valid for-hire trips per file month, service and dispatching base, with the base's share of the month.
WITH __TRIP_CTES__,
per_base AS (
    SELECT yearmonth, industry_type_id, dispatching_base_num, count(*) AS trips FROM (
        SELECT yearmonth, 2 AS industry_type_id, dispatching_base_num FROM valid_fhv
        UNION ALL SELECT yearmonth, 3, dispatching_base_num FROM valid_fhvhv)
    GROUP BY ALL
)
SELECT CAST(yearmonth AS BIGINT) AS yearmonth, CAST(industry_type_id AS BIGINT) AS industry_type_id,
    dispatching_base_num, CAST(trips AS BIGINT) AS trips,
    CAST(trips AS DOUBLE) / sum(trips) OVER (PARTITION BY yearmonth, industry_type_id) AS share
FROM per_base
