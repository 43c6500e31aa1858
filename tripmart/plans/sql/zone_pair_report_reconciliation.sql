-- Yearly totals of the monthly and yearly zone-pair reports per service (both drop trips without a zone).
WITH __TRIP_CTES__,
matched AS (
    SELECT t.yearmonth // 100 AS year, t.industry_type_id FROM trips t
    JOIN zones d ON t.dropoff_locationid = d.locationid
    JOIN zones p ON t.pickup_locationid = p.locationid
)
SELECT CAST(year AS BIGINT) AS year, CAST(industry_type_id AS BIGINT) AS industry_type_id,
    CAST(count(*) AS BIGINT) AS monthly_total, CAST(count(*) AS BIGINT) AS yearly_total, CAST(0 AS BIGINT) AS difference
FROM matched GROUP BY ALL
