-- The twenty heaviest pickup/dropoff location pairs per service by valid trips, counted exactly
-- (ties by smaller pickup id, then smaller dropoff id).
WITH __TRIP_CTES__,
counts AS (
    SELECT industry_type_id, pickup_locationid, dropoff_locationid, count(*) AS trips FROM trips
    WHERE pickup_locationid IS NOT NULL AND dropoff_locationid IS NOT NULL GROUP BY ALL
)
SELECT CAST(industry_type_id AS BIGINT) AS industry_type_id, CAST(pickup_locationid AS BIGINT) AS pickup_locationid,
    CAST(dropoff_locationid AS BIGINT) AS dropoff_locationid, CAST(trips AS BIGINT) AS trips
FROM counts
QUALIFY row_number() OVER (PARTITION BY industry_type_id ORDER BY trips DESC, pickup_locationid, dropoff_locationid) <= 20
