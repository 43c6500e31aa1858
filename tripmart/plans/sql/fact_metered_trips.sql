-- One row per valid yellow (0) or green (1) trip with epoch time keys, status key, measures and a count of 1.
WITH __TRIP_CTES__
SELECT tripid, pickup_locationid, dropoff_locationid,
    CAST(epoch(pickup_datetime) AS BIGINT) AS pickup_datetime_id,
    CAST(epoch(dropoff_datetime) AS BIGINT) AS dropoff_datetime_id, yearmonth,
    md5(concat_ws('-',
        coalesce(CAST(payment_type AS VARCHAR), '_dbt_utils_surrogate_key_null_'),
        coalesce(CAST(vendorid AS VARCHAR), '_dbt_utils_surrogate_key_null_'),
        coalesce(store_and_fwd_flag, '_dbt_utils_surrogate_key_null_'),
        coalesce(CAST(ratecodeid AS VARCHAR), '_dbt_utils_surrogate_key_null_'))) AS trip_status_id,
    CAST(0 AS BIGINT) AS industry_type_id, trip_distance, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
    CAST(NULL AS DECIMAL(38, 9)) AS ehail_fee, improvement_surcharge, total_amount, congestion_surcharge,
    CAST(1 AS BIGINT) AS trip_count
FROM valid_yellow
UNION ALL
SELECT tripid, pickup_locationid, dropoff_locationid,
    CAST(epoch(pickup_datetime) AS BIGINT), CAST(epoch(dropoff_datetime) AS BIGINT), yearmonth,
    md5(concat_ws('-',
        coalesce(CAST(payment_type AS VARCHAR), '_dbt_utils_surrogate_key_null_'),
        coalesce(CAST(trip_type AS VARCHAR), '_dbt_utils_surrogate_key_null_'),
        coalesce(CAST(vendorid AS VARCHAR), '_dbt_utils_surrogate_key_null_'),
        coalesce(store_and_fwd_flag, '_dbt_utils_surrogate_key_null_'),
        coalesce(CAST(ratecodeid AS VARCHAR), '_dbt_utils_surrogate_key_null_'))),
    CAST(1 AS BIGINT), trip_distance, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
    ehail_fee, improvement_surcharge, total_amount, congestion_surcharge, CAST(1 AS BIGINT)
FROM valid_green
