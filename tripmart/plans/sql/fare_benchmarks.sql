-- Quartiles of fares and hourly fares between every two zones, over valid metered trips paid by card or in cash.
WITH __TRIP_CTES__,
paid AS (
    SELECT 0 AS industry_type_id, pickup_locationid, dropoff_locationid, CAST(fare_amount AS DOUBLE) AS fare, epoch(dropoff_datetime) - epoch(pickup_datetime) AS seconds
    FROM valid_yellow WHERE payment_type IN (1, 2)
    UNION ALL SELECT 1, pickup_locationid, dropoff_locationid, CAST(fare_amount AS DOUBLE), epoch(dropoff_datetime) - epoch(pickup_datetime)
    FROM valid_green WHERE payment_type IN (1, 2)
),
priced AS (SELECT *, CASE WHEN seconds > 0 THEN fare / (seconds / 3600) END AS hourly FROM paid)
SELECT CAST(industry_type_id AS BIGINT) AS industry_type_id, pickup_locationid, dropoff_locationid, count(*) AS trips,
    quantile_cont(fare, 0.25) AS fare_p25, quantile_cont(fare, 0.5) AS fare_p50, quantile_cont(fare, 0.75) AS fare_p75,
    quantile_cont(hourly, 0.25) AS hourly_p25, quantile_cont(hourly, 0.5) AS hourly_p50, quantile_cont(hourly, 0.75) AS hourly_p75
FROM priced GROUP BY ALL
