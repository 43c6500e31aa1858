-- One row per valid FHV (2) or FHVHV (3) trip with epoch time keys, base key and a count of 1.
WITH __TRIP_CTES__
SELECT tripid, pickup_locationid, dropoff_locationid,
    CAST(epoch(pickup_datetime) AS BIGINT) AS pickup_datetime_id,
    CAST(epoch(dropoff_datetime) AS BIGINT) AS dropoff_datetime_id, yearmonth,
    md5(concat_ws('-',
        coalesce(dispatching_base_num, '_dbt_utils_surrogate_key_null_'),
        coalesce(affiliated_base_number, '_dbt_utils_surrogate_key_null_'),
        coalesce(CAST(sr_flag AS VARCHAR), '_dbt_utils_surrogate_key_null_'))) AS base_num_sr_id,
    CAST(2 AS BIGINT) AS industry_type_id, CAST(1 AS BIGINT) AS trip_count
FROM valid_fhv
UNION ALL
SELECT tripid, pickup_locationid, dropoff_locationid,
    CAST(epoch(pickup_datetime) AS BIGINT), CAST(epoch(dropoff_datetime) AS BIGINT), yearmonth,
    md5(concat_ws('-',
        coalesce(dispatching_base_num, '_dbt_utils_surrogate_key_null_'),
        coalesce(hvfhs_license_num, '_dbt_utils_surrogate_key_null_'),
        coalesce(CAST(sr_flag AS VARCHAR), '_dbt_utils_surrogate_key_null_'))),
    CAST(3 AS BIGINT), CAST(1 AS BIGINT)
FROM valid_fhvhv
