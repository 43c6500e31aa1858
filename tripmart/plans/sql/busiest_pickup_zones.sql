-- Top ten pickup zones per file month and service by valid trips (ties by smaller id).
WITH __TRIP_CTES__,
counts AS (
    SELECT yearmonth, industry_type_id, pickup_locationid, count(*) AS trips
    FROM trips WHERE pickup_locationid IS NOT NULL GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY yearmonth, industry_type_id
        ORDER BY trips DESC, pickup_locationid ASC) AS rank
    FROM counts
)
SELECT CAST(r.yearmonth AS BIGINT) AS yearmonth, CAST(r.industry_type_id AS BIGINT) AS industry_type_id,
    CAST(r.rank AS BIGINT) AS rank, CAST(r.pickup_locationid AS BIGINT) AS pickup_locationid, z.zone,
    CAST(r.trips AS BIGINT) AS trips
FROM ranked r LEFT JOIN zones z ON z.locationid = r.pickup_locationid
WHERE r.rank <= 10
