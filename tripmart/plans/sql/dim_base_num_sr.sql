-- Distinct base tuples of valid for-hire trips; the attribute a service lacks is 'NA'.
WITH __TRIP_CTES__,
fhv AS (
    SELECT DISTINCT dispatching_base_num, affiliated_base_number, 'NA' AS hvfhs_license_num, sr_flag FROM valid_fhv
),
fhvhv AS (
    SELECT DISTINCT dispatching_base_num, 'NA' AS affiliated_base_number, hvfhs_license_num, sr_flag FROM valid_fhvhv
)
SELECT DISTINCT * FROM (
    SELECT md5(concat_ws('-',
            coalesce(dispatching_base_num, '_dbt_utils_surrogate_key_null_'),
            coalesce(affiliated_base_number, '_dbt_utils_surrogate_key_null_'),
            coalesce(CAST(sr_flag AS VARCHAR), '_dbt_utils_surrogate_key_null_'))) AS base_num_sr_id,
        dispatching_base_num, affiliated_base_number, hvfhs_license_num, sr_flag
    FROM fhv
    UNION ALL
    SELECT md5(concat_ws('-',
            coalesce(dispatching_base_num, '_dbt_utils_surrogate_key_null_'),
            coalesce(hvfhs_license_num, '_dbt_utils_surrogate_key_null_'),
            coalesce(CAST(sr_flag AS VARCHAR), '_dbt_utils_surrogate_key_null_'))),
        dispatching_base_num, affiliated_base_number, hvfhs_license_num, sr_flag
    FROM fhvhv)
