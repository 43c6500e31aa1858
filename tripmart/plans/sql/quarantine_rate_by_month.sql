-- Share of staged trips quarantined per service and file month.
WITH __TRIP_CTES__,
tagged AS (
    SELECT 'yellow' AS service, yearmonth, quality_warn, quality_drop FROM tagged_yellow
    UNION ALL SELECT 'green', yearmonth, quality_warn, quality_drop FROM tagged_green
    UNION ALL SELECT 'fhv', yearmonth, quality_warn, quality_drop FROM tagged_fhv
    UNION ALL SELECT 'fhvhv', yearmonth, quality_warn, quality_drop FROM tagged_fhvhv
)
SELECT service, CAST(yearmonth AS BIGINT) AS yearmonth, CAST(count(*) AS BIGINT) AS staged_rows,
    CAST(count(*) FILTER (WHERE len(quality_warn) > 0 OR len(quality_drop) > 0) AS BIGINT) AS invalid_rows,
    CAST(count(*) FILTER (WHERE len(quality_warn) > 0 OR len(quality_drop) > 0) AS DOUBLE) / count(*) AS invalid_share
FROM tagged GROUP BY service, yearmonth
