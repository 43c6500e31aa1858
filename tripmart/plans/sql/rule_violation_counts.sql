-- Staged trips breaking each rule, per service, file month and rule list.
WITH __TRIP_CTES__,
tagged AS (
    SELECT 'yellow' AS service, yearmonth, quality_warn, quality_drop FROM tagged_yellow
    UNION ALL SELECT 'green', yearmonth, quality_warn, quality_drop FROM tagged_green
    UNION ALL SELECT 'fhv', yearmonth, quality_warn, quality_drop FROM tagged_fhv
    UNION ALL SELECT 'fhvhv', yearmonth, quality_warn, quality_drop FROM tagged_fhvhv
),
fired AS (
    SELECT service, yearmonth, 'warn' AS rule_list, unnest(quality_warn) AS rule_name FROM tagged
    UNION ALL SELECT service, yearmonth, 'drop', unnest(quality_drop) FROM tagged
)
SELECT service, CAST(yearmonth AS BIGINT) AS yearmonth, rule_list, rule_name, CAST(count(*) AS BIGINT) AS violations
FROM fired GROUP BY ALL
