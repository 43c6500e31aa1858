-- Dispatching base numbers written several ways (letter case, surrounding blanks) in the raw for-hire tables.
WITH spellings AS (
    SELECT dispatching_base_num AS spelling, count(*) AS n FROM (
        SELECT dispatching_base_num FROM raw_fhv_trips UNION ALL SELECT dispatching_base_num FROM raw_fhvhv_trips)
    WHERE dispatching_base_num IS NOT NULL GROUP BY 1
)
SELECT upper(regexp_replace(spelling, '^\s+|\s+$', '', 'g')) AS base_normal,
    CAST(count(*) AS BIGINT) AS variants, CAST(sum(n) AS BIGINT) AS rows
FROM spellings GROUP BY 1 HAVING count(*) >= 2
