-- The most valid trips under way at one moment of each service and pickup date, counted anew at every moment that can be a peak.
WITH __TRIP_CTES__,
lasting AS (SELECT industry_type_id, pickup_datetime AS begun, dropoff_datetime AS ended FROM trips WHERE dropoff_datetime > pickup_datetime),
moments AS (
    SELECT DISTINCT industry_type_id, CAST(begun AS DATE) AS pickup_date, begun AS moment FROM lasting
    UNION SELECT DISTINCT industry_type_id, CAST(begun AS DATE), CAST(CAST(begun AS DATE) AS TIMESTAMP) FROM lasting
),
loads AS (
    SELECT m.industry_type_id, m.pickup_date, m.moment, count(t.begun) AS n
    FROM moments m LEFT JOIN lasting t ON t.industry_type_id = m.industry_type_id AND t.begun <= m.moment AND t.ended > m.moment
    GROUP BY ALL
)
SELECT CAST(industry_type_id AS BIGINT) AS industry_type_id, pickup_date, CAST(max(n) AS BIGINT) AS peak_trips,
    arg_max(moment, (n, -epoch_us(moment))) AS peak_at
FROM loads GROUP BY industry_type_id, pickup_date
